"""Preparation of text corpora for model training: filters, deduplication, sampling, sharding and search."""
