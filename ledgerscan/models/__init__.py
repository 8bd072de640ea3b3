"""Scoring and clustering models that complement the fixed rules."""
