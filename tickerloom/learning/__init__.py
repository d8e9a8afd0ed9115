"""Machine learning models trained on the stored prices and articles."""
