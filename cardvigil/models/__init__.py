"""Scoring, segmentation and forecasting models trained on historical data to complement the fixed rules."""
