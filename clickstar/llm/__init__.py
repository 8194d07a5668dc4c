"""Preparing text for training language models: cleaning, deduplication, mixing, sharding, formatting.

Every module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables.  Nothing outside this subpackage imports it.
"""
