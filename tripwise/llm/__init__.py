"""Operators that prepare text, embeddings and web pages as training data.

Each module holds one operator with its own interface; ``queries`` applies
them to whole tables.  Nothing outside this package imports it.
"""
