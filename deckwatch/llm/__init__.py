"""Operators that prepare text corpora, web pages and embeddings for model training.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to whole landed tables.
"""
