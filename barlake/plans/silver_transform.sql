WITH deliveries AS ({{bronze_union_by_name}})
SELECT * FROM ({{snapshot_of_deliveries}})
