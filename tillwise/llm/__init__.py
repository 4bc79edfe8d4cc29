"""Prepare language model training data from web pages, documents and conversations.

Each operator takes and returns DataFrames. `queries` applies them to a directory of tables. Nothing
else in the library depends on this package.
"""
