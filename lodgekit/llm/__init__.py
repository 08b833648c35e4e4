"""Corpus preparation: extraction, filtering, deduplication, scans and token output."""
