"""Operators for preparing large text corpora as language-model training data.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies
them to a folder of Parquet tables. Nothing outside this package imports it.
"""
