"""Operators that prepare text, chats and embeddings for training language models.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to the tables of a data folder. Nothing else in the library
imports this package.
"""
