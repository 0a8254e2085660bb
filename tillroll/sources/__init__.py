"""Readers and writers for data folders, CSV deliveries, replaceable tables, results and databases."""
