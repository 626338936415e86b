"""Skew-resistant DataFrame operators that keep work distributed when one key dominates the data."""
