"""Approximate aggregations, model-based imputation and forecasting."""
