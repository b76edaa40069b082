"""Operators that prepare a text corpus and its embeddings for training language models.

Nothing else in fitloom depends on this subpackage. ``jobs`` applies each operator to a data directory.
"""
