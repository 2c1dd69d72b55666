"""Idempotent batch jobs that publish their results to a store."""
