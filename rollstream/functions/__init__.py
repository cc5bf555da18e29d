"""Column functions: JSON field access, value conversions and time buckets."""
