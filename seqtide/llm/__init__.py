"""Operators that turn raw text collections into language-model training data.

Each module holds one operator with a general interface over DataFrames, and
the thin queries that run it over the ``documents``, ``pages``,
``conversations`` or ``embeddings`` tables of a folder.
"""
