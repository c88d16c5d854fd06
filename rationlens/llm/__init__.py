"""Operators that prepare a text corpus for training language models.

Each takes and returns DataFrames. Documents have a ``doc_id`` key and a ``text`` column; vectors have a ``vec_id`` key
and an ``embedding`` column. Operators that add columns overwrite input columns with the same names and preserve all
others. ``queries`` applies each operator to the tables in a data directory.
"""
