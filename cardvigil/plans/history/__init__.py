"""Batch evaluation of the four rules over the stored payment history."""
