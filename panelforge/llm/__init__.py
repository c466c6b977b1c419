"""Preparing text corpora for language models: scoring, filtering,
deduplicating, masking, tokenising and packing documents."""
