"""Models trained on the price history."""
