"""Rule variants and metrics for tuning rule parameters."""
