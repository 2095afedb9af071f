"""Conversion attribution based on each user's ad touches rather than the checkout campaign."""
