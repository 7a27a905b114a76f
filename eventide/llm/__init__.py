"""Preparing text corpora for language-model training: filters, deduplication, search, tokens, packing."""
