"""Nightly pipeline: the bronze, silver and gold stages and the catalog refresh."""
