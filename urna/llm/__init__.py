"""Preparing text for language-model training: deduplication, filtering, tokenizing and packing."""
