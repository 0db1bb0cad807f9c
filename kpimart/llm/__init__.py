"""Operators that turn a raw text corpus into training data.

They take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. Nothing else
in the library depends on this subpackage.
"""
