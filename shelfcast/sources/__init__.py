"""Schemas, readers and writers for input tables, CSV, JSON and stored tables."""
