"""Build and publish business reports on brands and generations."""
