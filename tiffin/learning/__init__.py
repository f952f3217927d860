"""Machine learning models trained on historical deliveries and orders."""
