"""Readers and writers for input tables, downloads, the lake, keyed tables and the catalog."""
