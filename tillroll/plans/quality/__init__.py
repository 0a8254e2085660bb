"""Data quality profiles of missing, duplicate and implausible values in deliveries and stored tables."""
