"""Queries over an archive of log dumps."""
