"""Operators that prepare a text corpus for training language models.

A documents table has an integer ``doc_id`` and a ``text``; an embeddings table has an integer
``vec_id`` and an ``embedding``. Operators read only these columns, so others may have any name.
Operators that filter or rewrite documents pass the other columns through unchanged.

``queries`` applies each operator to the tables in a data directory. Nothing outside this package
depends on it.
"""
