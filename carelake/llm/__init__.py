"""Operators for preparing large text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text`` and
any further columns) and, below it, the query that applies it to a folder of tables.
``text`` and ``repeats`` hold what several of them share.
"""
