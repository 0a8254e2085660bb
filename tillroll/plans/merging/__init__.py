"""Merge an incoming delivery into existing tables."""
