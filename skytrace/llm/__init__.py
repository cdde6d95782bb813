"""Operators that prepare training data for language models.

Token files, web archives, near-duplicate joins on word shingles and on
vectors, language identification, secret scans, main-text extraction,
nearest-neighbour search, sequence packing and source mixing.  The operators
take DataFrames and column names; ``queries`` applies them to the corpus
tables.
"""
