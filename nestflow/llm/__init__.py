"""Prepare text for language model training: extract, filter, deduplicate, format and pack it.

Each operator takes DataFrames and reads only the columns listed in its docstring, so other
columns can have any name. Nothing else in the library imports this package.
"""
