"""Clean, reconcile and analyse retail receipt data with Apache Spark."""

__version__ = "0.1.0"
