"""Reusable DataFrame plans that are robust to key skew."""
