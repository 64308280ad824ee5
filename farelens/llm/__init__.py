"""Operators that prepare text, vectors and web pages for training language
models: cleaning, deduplication, mixing, tokenising, sharding and search."""
