-- Bronze once the night's downloads have joined its history.
SELECT * FROM ({{bronze_union_by_name}})
UNION ALL BY NAME
SELECT * EXCLUDE (date), date AS trade_date FROM ({{bronze_ingest}})
