"""Operators for preparing language-model training data: cleaning, deduplication, scoring, search, packing."""
