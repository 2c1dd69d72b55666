"""Queries on the raw transaction feed."""
