SELECT download_id, symbol, outcome, len(data) AS data_lines, column_names,
       list_filter(['date', 'close', 'volume'], lambda c: NOT list_contains(column_names, c))
           AS missing_columns
FROM ({{download_lines}})
