"""Operators that turn a raw document corpus into training data.

Every operator is a function from DataFrame to DataFrame; ``queries`` applies
them to the tables of a data folder.
"""
