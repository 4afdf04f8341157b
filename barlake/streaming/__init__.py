"""Structured Streaming versions of the jobs, supporting out-of-order and arbitrarily late data."""
