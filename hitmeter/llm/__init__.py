"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. `jobs` applies each operator to a data
directory with its production parameters.
"""
