"""Queries for analysts investigating alerts."""
