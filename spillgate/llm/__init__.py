"""Operators that prepare a text corpus for training a language model.

Each module implements one operator (a function from DataFrames to a DataFrame) or part of one. `queries`
applies them to the tables in a data directory. Nothing else in the library imports this package.

Unless an operator documents otherwise, a word is a run of characters other than space and U+0009 to U+000D,
and null text is treated as an empty string.
"""
