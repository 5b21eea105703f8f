"""Smoothing, statistical tests, forecasting and evaluation for thousands of weekly demand series."""
