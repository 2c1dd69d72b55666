"""Fraud rules and analyses, implemented as DataFrame transformations."""
