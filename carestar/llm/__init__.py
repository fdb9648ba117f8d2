"""Operators that prepare text for language-model training, each a Spark job of its own.

Every operator takes a DataFrame of texts and returns a DataFrame; ``queries`` applies
them to the tables of a data folder. Nothing else in the library imports this package.
"""
