"""Operators that prepare a text corpus for language-model training.

Each module holds one operator that takes and returns DataFrames; ``jobs`` runs
them on a folder of tables. Nothing else in the library imports this package.
"""
