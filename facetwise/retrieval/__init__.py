"""Batch context retrieval for questions: similar documents, schema, history and instructions.

Throughout this package, ``questions`` has a ``project_id``, an ``embedding`` and an ID column named by ``key``.
``index`` is the document table.
"""
