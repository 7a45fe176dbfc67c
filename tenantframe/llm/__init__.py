"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames and column names and returns a DataFrame; ``jobs`` applies them to a corpus
directory. Nothing else in the library imports this package.

Unless documented otherwise, an operator returns one row per input row (including duplicate rows and null ids),
treats null text as empty, and preserves the input columns, overwriting any that share a name with one of its
output columns. Empty input produces an empty result with the same columns.
"""
