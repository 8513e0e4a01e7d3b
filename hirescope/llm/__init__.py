"""Preparation of language-model training data: tokenising, filtering, deduplicating, sharding."""
