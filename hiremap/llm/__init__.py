"""Operators that prepare text corpora for language-model training.

Every module holds one operator with a DataFrame interface, and next to it the thin job
functions that run it over a folder of tables.
"""
