"""Preparing text corpora and embeddings for training language models.

Each module holds one operator on plain DataFrames; ``jobs`` binds the
operators to the tables of a data folder.
"""
