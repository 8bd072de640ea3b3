"""Money flow analysis on the payment graph."""
