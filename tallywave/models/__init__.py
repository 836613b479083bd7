"""Forecasting, scoring and clustering models trained on usage data."""
