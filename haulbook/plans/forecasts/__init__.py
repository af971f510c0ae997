"""Trip duration and late delivery models trained on historical deliveries."""
