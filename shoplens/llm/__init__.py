"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to a folder of
tables.  Nothing else in the library imports this package.
"""
