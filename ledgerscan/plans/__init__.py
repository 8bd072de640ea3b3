"""Domain-agnostic query patterns that keep partitions balanced on large, skewed input."""
