"""Preparing text corpora for model training: duplicates, quality, mixing and packing."""
