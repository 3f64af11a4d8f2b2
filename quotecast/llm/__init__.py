"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over a documents table (``doc_id``, ``text``,
``source``, ...); ``jobs`` applies them to a folder of tables.
"""
