"""Preparation of training data for language models: filtering, deduplication, scanning, tokenizing and packing."""
