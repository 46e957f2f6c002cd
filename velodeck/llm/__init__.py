"""Preparing text corpora for training language models: duplicates, safety, packing, search."""
