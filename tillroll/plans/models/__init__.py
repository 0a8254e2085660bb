"""Imputation and prediction models, each evaluated on a holdout set."""
