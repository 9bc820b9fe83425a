"""Corpus preparation for language-model training: deduplication, filtering,
scoring, mixing, tokenisation and archive formats over document tables.

Every operator takes DataFrames and returns DataFrames.  Texts are read whole,
and null texts count as empty ones.
"""
