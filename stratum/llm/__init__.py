"""Preparation of language-model training data: deduplication, filtering,
sharding, tokenizing, packing, search and scoring of document tables.

Every operator takes DataFrames and column values, never paths of its own, and
nothing else in the library depends on this package.
"""
