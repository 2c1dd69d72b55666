"""Machine learning models trained on historical data and applied to later data."""
