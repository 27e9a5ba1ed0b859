"""Preparation of language-model training text as Spark jobs.

Each module holds one operator over a table of documents (``doc_id``, ``text``)
or of vectors. Nothing outside this package imports it.
"""
