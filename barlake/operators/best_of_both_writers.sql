WITH deliveries AS ({{bronze_union_by_name}})
{{best_of_deliveries}}
