"""Operators that prepare text corpora for training language models.

Each module holds one operator on plain DataFrames and a ``*_job`` that
applies it to the corpus tables below a root folder.
"""
