"""Preparing text corpora for language models: filtering, near duplicates, tokens, packing."""
