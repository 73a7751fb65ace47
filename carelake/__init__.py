"""carelake: hospital-operations analytics on Spark.

Raw extracts (patients, wards, admissions), a pharmacy inventory feed and lab
CSV drops are landed in a dated raw layer, cleaned into silver tables and shaped
into a star schema (three dimensions, a calendar and three facts) with reports,
data-quality audits, streaming variants and warehouse loading alongside.

Every step is a DataFrame function: column rules live in ``functions``, reusable
operators (keep-first deduplication, interval sweeps, bucketed scans, merges) in
``operators``, the jobs in ``plans``, readers and landing writers in ``sources``
and Structured Streaming jobs in ``streaming``.
"""

DEFAULT_AS_OF = "2025-12-31 06:00:00"

__all__ = ["DEFAULT_AS_OF"]
