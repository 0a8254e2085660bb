"""Account growth, activity and retention metrics."""
