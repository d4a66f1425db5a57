"""Operators that prepare documents and web pages as training data for language models.

Each module holds one operator with its own general interface; ``queries`` applies
them to whole tables and returns one small result row per document, page or piece.
"""
