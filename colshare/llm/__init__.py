"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface; :mod:`colshare.llm.queries` applies
them to a folder of tables. Inputs are DataFrames with an id and a text column (names are
parameters). A NULL text counts as an empty one unless a docstring says otherwise.
"""
