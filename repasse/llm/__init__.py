"""Operators that prepare large text corpora for training language models.

Every operator takes and returns DataFrames; ``queries`` applies each of them
to the stored tables.  Nothing outside this subpackage depends on it.
"""
