"""Preparation of text corpora for training language models.

Each module is one step: it takes DataFrames and returns DataFrames, and its docstring
says what the step does, how, and what becomes of nulls, empty texts and ties.
"""
