"""Operators that prepare text corpora for training language models.

Each module holds one operator: plain functions from DataFrames to DataFrames,
with the id and text columns as arguments. ``queries`` applies them to a folder
of tables. Inputs may hold nulls, repeated rows and further columns of any name.
"""
