"""Preparing text corpora for language-model training: cleaning, deduplication, mixing, tokens.

Every operator takes DataFrames and returns DataFrames.  ``queries`` applies
each one to a folder of tables.
"""
