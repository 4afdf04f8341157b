-- Best delivery first.
(close IS NOT NULL AND volume IS NOT NULL) DESC, ingestion_timestamp DESC NULLS LAST,
close DESC NULLS LAST, volume DESC NULLS LAST
