"""Corpus preparation for language models: vector search, tokenizing, deduplication,
filtering, archive audits and sequence packing.  No other part of the library imports it."""
