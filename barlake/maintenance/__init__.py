"""Table maintenance: merges, backfills, compaction, versioning and stock split adjustment."""
