"""Schemas and column lists for the input tables and the lake's datasets."""

TABLE_SCHEMAS = {
    "market_data_raw": """
        symbol string, date date, adj_close double, close double, high double, low double,
        open double, volume bigint, ingestion_timestamp timestamp, ingestion_date date""",
    "market_data_legacy": """
        date timestamp, open double, high double, low double, close double, volume double,
        dividends double, symbol string, ingestion_timestamp timestamp, ingestion_date date""",
    "price_downloads": """
        download_id bigint, symbol string, fetched_at timestamp, error_message string,
        header_lines int, body string""",
    "snapshot_archive": """
        symbol string, trade_date date, close double, volume bigint, return_1d double,
        return_30d double, sma_7 double, sma_30 double, volatility_7d double,
        ingestion_date date""",
    "run_reports": """
        report_path string, feed_id bigint, layer string, started_at timestamp, body string""",
    "watchlist": "symbol string, market string, feed_id bigint",
    "market_sessions": "market string, session_date date",
}

BAR_KEY = ["symbol", "trade_date"]

PRICE_COLUMNS = ["adj_close", "close", "high", "low", "open"]

REQUIRED_DOWNLOAD_COLUMNS = ["date", "close", "volume"]

REQUIRED_BRONZE_COLUMNS = [*REQUIRED_DOWNLOAD_COLUMNS, "symbol", "ingestion_timestamp"]

SILVER_COLUMNS = [
    *BAR_KEY,
    "close",
    "volume",
    "return_1d",
    "return_30d",
    "sma_7",
    "sma_30",
    "volatility_7d",
]

RANKING_COLUMNS = [
    *BAR_KEY,
    "close",
    "volume",
    "return_1d",
    "sma_7",
    "sma_30",
    "volatility_7d",
    "return_30d",
    "trend_signal",
    "score_final",
    "rank_position",
]

ALERT_COLUMNS = [
    *BAR_KEY,
    "volatility_7d",
    "return_30d",
    "alert_type",
    "alert_description",
    "severity",
]

BAR_SCHEMA = """
    symbol string, trade_date date, close double, volume bigint, ingestion_timestamp timestamp"""

FEATURE_SCHEMA = """
    symbol string, trade_date date, close double, volume bigint, return_1d double,
    return_30d double, sma_7 double, sma_30 double, volatility_7d double"""
