"""Models of clicks, purchase behaviour and ad effectiveness, trained on warehouse data."""
