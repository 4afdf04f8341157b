-- The archived snapshot rows with the alerts that they raise.
WITH snapshots AS (SELECT * FROM snapshot_archive)
{{raised_by_snapshots}}
