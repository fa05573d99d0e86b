"""Passenger jobs: features, reports, age imputation and survival models."""
