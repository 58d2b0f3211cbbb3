"""Forecasting, scoring and matching models trained on the data."""
