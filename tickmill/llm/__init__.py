"""Preparation of text corpora for training: filtering, deduplication, screening and packing."""
