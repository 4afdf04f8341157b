"""Data quality: per-layer validation and audits of bronze contents and completeness."""
