"""Operators that turn a corpus of documents and web pages into training data for language models.

They take DataFrames with a bigint `doc_id` and a string `text`. Other columns are ignored or passed
through unchanged, regardless of their names. Nothing outside this subpackage depends on it.
"""
