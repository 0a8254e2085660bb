"""Corpus preprocessing for language model training: filtering, deduplication, tokenization and sequence packing.

This package depends on the library's shared utilities, but nothing else in the library depends on it.
"""
