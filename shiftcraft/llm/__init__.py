"""Preparing text, page and vector collections for training language models.

Each module holds one operator on DataFrames with its own general interface;
``jobs`` applies them to whole tables. Nothing else in the library imports this
subpackage.
"""
