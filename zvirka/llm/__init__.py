"""Prepare text corpora for training language models: filter, deduplicate, mix and encode.

Nothing else in the library depends on this package. Its operators take a DataFrame of documents with an integer
``doc_id`` and a ``text`` column. Other columns are ignored or passed through, regardless of their names.
"""
