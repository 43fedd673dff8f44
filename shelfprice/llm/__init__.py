"""Preparing text corpora for language-model training: filtering, near-duplicate
removal, mixing, packing, token files, web archives, scoring and sharding.

Operators take and return DataFrames; ``queries`` applies them to a folder of
tables. Nothing outside this subpackage imports it.
"""
