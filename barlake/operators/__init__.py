"""Reusable DataFrame transformations, such as bar deduplication and skew-safe row numbering."""
