"""Prepare text and vectors as training data for language models.

Every module works on plain columns (a text column, an id column) and
returns DataFrames; ``queries`` applies each one to the corpus tables.
"""
