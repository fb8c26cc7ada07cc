"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator over a table of documents (``doc_id``, ``text``
and any other columns); ``jobs`` binds them to a folder of tables.
"""
