"""Operators that turn a raw text corpus into training data for language models.

Each takes a DataFrame of documents with `doc_id` and `text` columns. Operators that add columns overwrite any
existing column of the same name and preserve the rest. `jobs` applies each operator to a stored corpus.
"""
