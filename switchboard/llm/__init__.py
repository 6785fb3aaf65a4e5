"""Preparation of text corpora for language-model training: search, deduplication, filters, tokens, mixing."""
