"""Preparation of language-model training data: filtering, deduplication, packing and storage."""
