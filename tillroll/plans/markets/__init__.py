"""Brand competition analysis by category, shopper and basket."""
