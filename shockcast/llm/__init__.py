"""Operators that prepare text for training language models: cleaning, deduplication,
filtering, search, tokenizing and packing. Each takes DataFrames and returns DataFrames."""
