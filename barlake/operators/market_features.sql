WITH bars AS ({{best_bars}})
{{features_of_bars}}
