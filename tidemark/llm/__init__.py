"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function from DataFrames to DataFrames, and the ready-made
``run_*`` job that applies it to the tables of a data folder.
"""
