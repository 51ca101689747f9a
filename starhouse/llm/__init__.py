"""Corpus preparation for language models: deduplication, filtering, mixing, tokenizing and scoring."""
