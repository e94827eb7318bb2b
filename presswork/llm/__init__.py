"""Operators that prepare text corpora for training language models.

Each module holds one operator over a documents table (``doc_id``, ``text``
and any further columns). Nothing outside this package imports it.
"""
