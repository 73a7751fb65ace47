"""Structured Streaming jobs: lab drops, turnaround, bed census, pharmacy feed and stockout alerts.

Each job reads a folder of arriving files with a declared schema, keeps its
progress and state in a checkpoint folder (so a restart resumes without loss or
repeats) and is run here with ``availableNow`` triggers: process what has
arrived, then stop. Results land in Parquet tables whose writers are idempotent
per micro-batch.
"""
