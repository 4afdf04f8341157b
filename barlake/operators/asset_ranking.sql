WITH snapshots AS (SELECT * FROM snapshot_archive)
{{ranking_of_snapshots}}
