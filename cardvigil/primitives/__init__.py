"""Primitives that preserve parallelism under heavy key skew."""
