"""Batch jobs, grouped by subject area.

Each module exposes its logic as DataFrame transformations, and as jobs that apply those
transformations to the tables in a data folder.
"""
