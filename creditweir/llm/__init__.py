"""Operators that prepare text corpora for training language models.

They take a DataFrame of documents with ``doc_id`` and ``text``, and follow these conventions:

- Operators that add columns preserve the input columns, except where names collide.
- Operators that remove rows or lines return the input columns, regardless of their names.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
