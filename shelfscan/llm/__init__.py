"""Operators for preparing large text corpora: scoring, deduplication, search, archives, tokens."""
