"""Operators that prepare a text corpus for training language models.

The rest of the library does not import this package. ``queries`` applies each operator to its table.
"""
