"""Operators that prepare text for training language models: search, sharding, filtering, packing."""
