"""Operators that prepare text for training language models.

Each module holds one operator with its own interface; `jobs` runs them over whole tables.
"""
