"""Operators that prepare text corpora, conversations and vectors for training language models.

Each module holds one operator as functions from DataFrames to DataFrames; ``queries`` applies
them to the tables of a landing folder.  Nothing else in the library depends on this package.
"""
