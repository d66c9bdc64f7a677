"""Operators for preparing language-model training data.

Each module holds one operator that takes DataFrames and returns a DataFrame;
``jobs`` applies them to the tables of a folder.
"""
