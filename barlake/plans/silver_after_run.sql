-- Silver once the night's snapshot has joined the archived ones.
WITH deliveries AS ({{bronze_after_run}})
SELECT * FROM ({{snapshot_of_deliveries}})
UNION ALL BY NAME
SELECT * FROM snapshot_archive
