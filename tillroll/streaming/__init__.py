"""Structured Streaming jobs over file sources.

Duplicates and entire receipts can arrive weeks or months late and must still be processed, so no stream uses a
watermark. State is kept on disk instead, either in a RocksDB state store or in the stream's own
tables. Every stream can be stopped at any point and resumed without data loss or double counting.
"""
