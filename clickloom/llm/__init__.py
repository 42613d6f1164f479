"""Operators that turn a corpus of documents into training data.

Every operator takes DataFrames and returns a DataFrame; ``queries`` applies
each one to the tables of a folder.
"""
