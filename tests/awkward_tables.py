"""Edge-case input tables that satisfy only the documented data guarantees.

All data is synthetic, including the deliberately corrupted downloads and reports.
"""

import json
from datetime import UTC, date, datetime, time, timedelta
from random import Random

from tests.builders import day, bronze_row, download_row, history, night, report

# The last two sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_SYMBOLS = [
    None,
    "",
    "  ",
    " aaa\t",
    "AAA ",
    "ß",
    "Z" * 400,
    "Ａ",
    "\U0001f4c8",
]

_PEERS = ["AAA", "BBB", "CCC", "DDD", "Ａ", "\U0001f4c8"]
_HISTORY_DAYS = [n for n in range(-150, 29) if n % 7 < 5]


def build_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    bronze_rows = _bronze(rng)
    return {
        "market_data_raw": bronze_rows,
        "market_data_legacy": _legacy(rng, bronze_rows),
        "price_downloads": _downloads(),
        "snapshot_archive": _snapshots(rng),
        "run_reports": _reports(rng),
        "watchlist": _watchlist(),
        "market_sessions": _sessions(),
    }


def _bronze(rng: Random) -> list[dict]:
    market_returns = {n: rng.gauss(0, 0.025) for n in _HISTORY_DAYS}
    rows = []
    for i, symbol in enumerate(["QBENCHX", *_PEERS, None]):
        rows += _refetched_history(rng, symbol, market_returns, noise=0.005 * i)
    # A second share class and a misspelt duplicate, both perfectly correlated with their original.
    for original, duplicate in [("BBB", "BBB.B"), ("\U0001f4c8", "Ｂ")]:
        rows += [
            {**row, "symbol": duplicate} for row in rows if row["symbol"] == original
        ]

    # Hot key: one bar has about a third of all rows, with conflicting values and tied timestamps.
    for _ in range(len(rows) // 2):
        close = rng.choice([None, 50.0, 51.0])
        volume = rng.choice([None, 5, 5, 6])
        ingested_at = night(rng.randrange(18, 26), minutes=rng.randrange(90))
        rows.append(bronze_row("QBENCHX", day(18), close, volume, ingested_at))

    for symbol in EDGE_CASE_SYMBOLS:
        rows += [
            bronze_row(symbol, trade_date, 3.0, at=night(23))
            for trade_date in (None, None, day(5))
        ]
    rows += history("FLAT", [0.1] * 100, first_day=-75)
    rows += history("STEADY", [1.01**n for n in range(100)], first_day=-75)
    rows += history(
        "WILD", [1e-4, 1e9, 0.0, -0.0, -3.0, 5.0, None, 2.0], volume=2**62, at=night(9)
    )
    rows += history("SPLIT", [100.0, 101.0, 103.0, 102.0, 104.0, 108.0], at=night(5))
    rows += history("SPLIT", [51.5, 0.0, 52.0, 54.0, 55.0], first_day=2, at=night(24))
    rows += [
        bronze_row("UNDATED", None),
        bronze_row(
            "OLD", date(1969, 12, 31), at=datetime(1969, 12, 31, 23, 59, 59, 5, UTC)
        ),
        bronze_row("OLD", date(1900, 1, 1), ingestion_date=day(27)),
        bronze_row("BIG", day(1), volume=2**53 + 1),
    ]
    rng.shuffle(rows)
    return rows


def _refetched_history(
    rng: Random, symbol: str | None, market_returns: dict[int, float], noise: float
) -> list[dict]:
    rows, price = [], 50.0
    for day_offset, market_return in market_returns.items():
        price *= 1 + market_return + rng.gauss(0, noise)
        for _ in range(rng.choice([0, *[1, 2] * 8])):
            close = rng.choice([None, 0.0, price * 1.001, *[price] * 60])
            volume = rng.choice([None, -1, 0, 90_000, *range(1000, 1030)])
            ingested_at = night(
                max(day_offset, 0) + rng.choice([0, 0, 2, 24]), seconds=rng.randrange(2)
            )
            prices = {
                name: rng.choice([None, price * 0.99, price, price * 1.01])
                for name in ("open", "high", "low", "adj_close")
            }
            row = bronze_row(
                symbol, day(day_offset), close, volume, ingested_at, **prices
            )
            rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _legacy(rng: Random, bronze_rows: list[dict]) -> list[dict]:
    rows = [
        bronze_row("ONLY_LEGACY", night(3)),
        bronze_row("BIG", night(1), volume=2.0**53),
    ]
    for row in rng.sample(bronze_rows, 300):
        time_of_day = rng.choice([time.min, time(3), time.max])
        rows.append(
            {
                **row,
                "date": row["date"] and datetime.combine(row["date"], time_of_day, UTC),
                "close": rng.choice([row["close"], row["close"], None, 49.5]),
                "volume": rng.choice([float(row["volume"] or 0), None, 0.5]),
                "dividends": rng.choice([0.0, -0.0, 0.25]),
                "ingestion_timestamp": rng.choice(
                    [row["ingestion_timestamp"], None, night(28)]
                ),
            }
        )
    return rows


def _downloads() -> list[dict]:
    dates = [
        "2026-06-29 00:00:00-04:00",
        " 2026-06-26",
        "2026-02-30",
        "2026-6-1",
        "0000-01-01",
        "",
    ]
    prices = [
        "1e2",
        "-.5",
        "+3.",
        "1e999",
        "NaN",
        "inf",
        "12d",
        "0x1p3",
        "1_0",
        " 7 ",
        "7\t",
        "٣",
    ]
    volumes = [
        "12.0",
        "12.5",
        "-1",
        "+4",
        "1.2e3",
        str(2**63 - 1),
        str(2**63),
        f"{2**53 + 1}.00",
    ]
    edge_case_lines = [
        *(f"{cell},1,1" for cell in dates),
        *(f"2026-06-01,{cell},1" for cell in prices),
        *(f"2026-06-02,1,{cell}" for cell in [*volumes, *prices]),
    ]
    valid_csv = "Date,Close,Volume\n2026-06-30,51.5,7\n"
    return [
        download_row(1, valid_csv, "AAA"),
        download_row(2, valid_csv, "AAA", fetched_at=night(29, hours=1)),
        download_row(
            3,
            "\r\n\n VOLUME\t,Adj Close, close ,DATE\r\n\r\n1,2,3,2026-06-30\r\n",
            " bbb",
        ),
        download_row(
            4, "Date,Close,close,Symbol\nx\n2026-06-30,1,2,OTHER", "CCC", header_lines=2
        ),
        download_row(
            5, "Date,Adj  Close,ÚLTIMO,\n2026-06-30,1,2,", "DDD", header_lines=0
        ),
        download_row(6, "\n".join(["Date,Close,Volume", *edge_case_lines]), "CELLS"),
        download_row(7, valid_csv, error_message=""),
        download_row(8, valid_csv + "2026-06-2"),
        download_row(9, valid_csv + " \n"),
        download_row(10, valid_csv, header_lines=2**31 - 1),
        download_row(11, "<html>\n<p>Busy, sorry</p>"),
        download_row(12, "<html>\n</html>", "", header_lines=-1),
        download_row(13, "Date,Close,Volume"),
        download_row(14, "\n\r\n"),
        download_row(15, None),
    ]


def _snapshots(rng: Random) -> list[dict]:
    start = date(2025, 3, 20)
    returns = [
        None,
        0.0,
        -0.0,
        -1e-5,
        0.01005,
        0.29,
        123456.789,
        0.1,
        -0.1,
        0.15,
        -0.15,
        0.2,
        -0.2,
    ]
    rows = [
        {
            "symbol": rng.choice([*EDGE_CASE_SYMBOLS, *_PEERS, *"EFGHIJKLMNO"]),
            "trade_date": rng.choice(
                [None, *(start + timedelta(n) for n in range(0, 22, 3))]
            ),
            "close": rng.choice([None, 1.0, 2.0]),
            "volume": rng.choice([None, 1, 2**40]),
            "return_1d": rng.choice([None, 0.0, 0.01]),
            "return_30d": rng.choice(returns),
            "sma_7": rng.choice([None, 1.0, 2.0]),
            "sma_30": rng.choice([None, 1.0]),
            "volatility_7d": rng.choice(
                [None, 0.0, 0.03, 0.05, 0.07, 0.1, 0.11, 0.12345]
            ),
            "ingestion_date": start + timedelta(rng.choice([0, 1, 5, 11, 12, 13, 20])),
        }
        for _ in range(700)
    ]
    null_symbol_row = {"return_30d": 0.5, "ingestion_date": start + timedelta(3)}
    hot_key_row = {
        **rows[0],
        "symbol": "QBENCHX",
        "trade_date": start,
        "volatility_7d": 0.08,
    }
    return [*rows, null_symbol_row, *[hot_key_row] * 350]


def _reports(rng: Random) -> list[dict]:
    def generate_body() -> str:
        count = rng.choice(
            [*[100] * 8, 125, 126, 74, 0, -5, 2**62, "100", 100.5, 100.0, None]
        )
        metrics = {
            **dict.fromkeys(["rows_ingested", "rows_processed", "ranking_rows"], count),
            "ingestion_duration_seconds": rng.choice(
                [rng.random(), 3, 1e-7, "3", None]
            ),
            "missing_assets": rng.choice([[], ["B", "A"], [1], "A", None]),
        }
        column_names = rng.sample(["date", "close", "Close", "a.b"], rng.randrange(5))
        dtypes = {name: rng.choice(["int64", "float64"]) for name in column_names}
        fields = {
            "pipeline_status": rng.choice(
                [*["SUCCESS"] * 8, "FAILED", "success", True]
            ),
            "status": rng.choice(
                ["SUCCESS", "WARNING", "FAILED", "FAILED", 7, ["FAILED"]]
            ),
            "current_step": rng.choice(["load", "export", "Export", None, {}]),
            "schema": rng.choice(
                [{"dtypes": dtypes}, {"dtypes": dtypes}, {"dtypes": []}, 1]
            ),
            "metrics": rng.choice([*[metrics] * 8, [metrics], "none"]),
            "date_range": {
                "max_trade_date": rng.choice(["2026-06-01", "2026-02-30", "NaT", 1])
            },
            "missing_columns": rng.choice(
                [None, [], ["b", "a"], {"y": ["b", "a"], "x": []}, {}, 1]
            ),
        }
        text = json.dumps(fields, indent=1)
        malformed = [
            text[:-1],
            text[:60],
            text + "}",
            text + text,
            f"[{text}]",
            f"{text},{text}",
        ]
        return rng.choice([*[text] * 60, f"\n{text} ", *malformed, "", "null", "{}"])

    minute_offsets = [0, 0, 5, 59, 60, 60 + 1e-6 / 60, 65, 24 * 60 - 1]
    return [
        report(
            report_id,
            rng.choice(["bronze", "bronze", "silver", "gold"]),
            night(
                rng.choice([0, 1, 2, 5, 6, 7, 11]), minutes=rng.choice(minute_offsets)
            ),
            generate_body(),
            feed_id=rng.choice([1, 1, 1, 2, 3, 4, 5, -6]),
        )
        for report_id in range(500)
    ]


def _watchlist() -> list[dict]:
    listings = [
        *((symbol, "NX", 1) for symbol in [*_PEERS, "FLAT", "STEADY"]),
        *(
            (symbol, "SX", 2)
            for symbol in ["SPLIT", "WILD", "UNDATED", "NEVER", "aaa", "SS", ""]
        ),
        ("QBENCHX", "SX", None),
        ("OLD", "NX", None),
        ("BIG", "NO_CALENDAR", 3),
    ]
    return [
        dict(zip(("symbol", "market", "feed_id"), row, strict=True)) for row in listings
    ]


def _sessions() -> list[dict]:
    holidays_by_market = {"NX": {-20, 3}, "SX": {-21, -20, 18}}
    rows = [
        {"market": market, "session_date": day(day_offset)}
        for market, holidays in holidays_by_market.items()
        for day_offset in range(-120, 40)
        if day_offset % 7 < 5 and day_offset not in holidays
    ]
    return [*rows, *rows[::9]]
