"""Queries on the merchant directory."""
