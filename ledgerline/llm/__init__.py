"""Operators for preparing language-model training data at cluster scale.

Each module holds one operator over plain DataFrames; :mod:`queries` applies
them to a folder of Parquet tables.
"""
