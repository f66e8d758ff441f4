"""Models trained on the hourly metrics."""
