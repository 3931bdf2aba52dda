"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions from DataFrames to DataFrames,
and a ``*_query(spark, folder)`` form that reads its table from a folder.
"""
