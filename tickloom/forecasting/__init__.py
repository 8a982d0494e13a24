"""Forecasts for many daily series at once, with prediction intervals and evaluation."""
