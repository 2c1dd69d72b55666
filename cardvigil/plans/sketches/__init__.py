"""Approximate queries backed by compact, persisted sketches of the payment history."""
