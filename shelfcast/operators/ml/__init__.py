"""Demand models, stockout risk, anomaly detection and clustering."""
