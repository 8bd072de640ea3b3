"""DataFrame transformations that profile payments and review, trace and tune alerts."""
