"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text`` and any
further columns); ``queries`` applies them with their standard parameters to a folder of
tables. Nothing outside this subpackage imports it.
"""
