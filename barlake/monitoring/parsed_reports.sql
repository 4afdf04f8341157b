-- Each report with its body as JSON, null unless it is one complete object.
SELECT * EXCLUDE (body),
       CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS report
FROM run_reports
