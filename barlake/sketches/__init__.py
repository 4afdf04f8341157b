"""Approximate queries with stated error bounds, for when exact computation is too expensive."""
