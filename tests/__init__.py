"""Tests for the cardvigil library."""
