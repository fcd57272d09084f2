"""Readers and writers for corpora, shards, weights and result tables."""
