"""Operators that prepare text corpora for training language models.

Each module is one operator over DataFrames with general parameters; the job
functions of `queries` apply them to the tables of a data folder.
"""
