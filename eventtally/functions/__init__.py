"""Column functions: time parsing and minute buckets, UTF-16 length, status and rounding."""
