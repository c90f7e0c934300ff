"""Spark jobs that prepare text for training language models.

Each module holds one operator, which takes and returns DataFrames, and the
query that applies it to the tables of a corpus folder.
"""
