"""Ingestion of deliveries into a store: parsing, validation, deduplication and writing."""
