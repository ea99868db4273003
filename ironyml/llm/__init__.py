"""Operators that prepare large text corpora for training language models.

Each module holds one operator over plain DataFrames; ``jobs`` applies them
to the tables of a folder.
"""
