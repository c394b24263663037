"""Occupancy models: feature engineering, training, scoring and evaluation."""
