"""Operators that prepare text for training language models.

Each module holds one operator that takes and returns DataFrames, or columns.
Columns of the input that an operator does not name are ignored, so tables may
carry any others. ``queries`` applies the operators to whole tables.
"""
