"""Preparation of text corpora for training: quality, duplicates, privacy, mixing and packing."""
