"""Corpus preparation for training language models: filtering, deduplication, mixing, packing."""
