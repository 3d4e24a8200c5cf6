"""Preparation of text corpora for language-model training: deduplication, cleaning, tokens, packing."""
