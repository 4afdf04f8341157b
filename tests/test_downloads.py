"""Tests for parsing price downloads. All bodies, including the corrupted ones, are synthetic."""

from itertools import product

import pytest
from pyspark.sql.functions import col, explode

from barlake.functions.cells import parse_price_cell
from barlake.plans.bronze import bronze_ingest
from barlake.sources.downloads import (
    MAX_EXTRA_COLUMNS,
    NoUsableDownloads,
    inspect_downloads,
    landed_prices,
    parse_downloads,
    read_landing_folder,
)
from barlake.streaming.bronze import stream_bronze_ingest
from tests.builders import day, download_row, make_df, values

VALID_CSV = "Date,Close,Volume\n2026-06-01,1.5,7\n"


def downloads(spark, *rows):
    return make_df(spark, "price_downloads", rows)


def test_each_download_is_parsed_with_its_own_header(spark):
    reordered_csv = (
        " VOLUME ,Adj Close,date\r\n\r\n12.0, 2.5 ,2026-06-02 00:00:00-04:00\r\n"
    )
    prices = parse_downloads(
        downloads(spark, download_row(1, VALID_CSV), download_row(2, reordered_csv))
    )
    assert values(prices, "date", "close", "adj_close", "volume") == [
        (day(0), 1.5, None, 7),
        (day(1), None, 2.5, 12),
    ]


def test_unparseable_cells_become_null_without_dropping_rows(spark):
    too_large = "9" * 400 + ".0"
    body = f"Date,Close,Volume\n2026-02-30,NaN,1.5\n06/01/2026,12d,n/a\n,{too_large},{2**63}"
    prices = parse_downloads(downloads(spark, download_row(1, body)))
    assert values(prices, "date", "close", "volume") == [(None, None, None)] * 3


@pytest.mark.parametrize("query", [bronze_ingest, stream_bronze_ingest])
def test_volume_parsing_never_rounds_or_fails_ingestion(run, query):
    valid = {
        "0e99": 0,
        "-0.0e-99999999999": 0,
        "1.20e3": 1200,
        "-1500e-2": -15,
        "+.5e1": 5,
    }
    valid |= {"007.": 7, "9.223372036854775807e18": 2**63 - 1, f"1{'0' * 50}e-50": 1}
    invalid = [
        "1e-999999999",
        "1e2147483647",
        "1e-30",
        "12.00000000000000000001",
        "1e" + "9" * 400,
    ]
    invalid += ["9.223372036854775808e18", "1e19", "15e-1"]
    expected = valid | dict.fromkeys(invalid)
    rows = [
        download_row(n, f"Date,Close,Volume\n,1,{cell}", cell)
        for n, cell in enumerate(expected)
    ]

    ingested = run(query, price_downloads=[*rows, download_row(-1, VALID_CSV, "good")])

    assert dict(values(ingested, "symbol", "volume")) == expected | {"good": 7}


def test_extra_columns_are_preserved_regardless_of_name(spark):
    body = "Date,Close,Volume,Stock Splits,Currency,Symbol,52w %\n,1,1,2, BRL ,x,3\n,2,1,n/a,,y,4"
    prices = landed_prices(
        downloads(spark, download_row(1, body), download_row(2, VALID_CSV))
    )
    assert prices.select("stock_splits", "currency", "extra_cells").orderBy(
        "close"
    ).collect() == [
        (2.0, "BRL", {"symbol": "x", "52w_%": "3"}),
        (None, None, None),
        (None, "", {"symbol": "y", "52w_%": "4"}),
    ]


def test_single_non_numeric_cell_does_not_change_extra_column_type(spark):
    prices = landed_prices(
        downloads(spark, download_row(1, "Close,Dividends\n1,0\n2,0.5\n3,tba"))
    )
    assert prices.orderBy("close").select("dividends", "extra_cells").collect() == [
        (0.0, {}),
        (0.5, {}),
        (None, {"dividends": "tba"}),
    ]


def test_extra_columns_over_the_limit_stay_in_extra_cells(spark):
    names = [f"c{n:03d}" for n in range(MAX_EXTRA_COLUMNS + 2)]
    prices = landed_prices(
        downloads(spark, download_row(1, "\n".join([",".join(names)] * 2)))
    )
    assert (
        set(names) - set(prices.columns)
        == set(prices.first().extra_cells)
        == set(names[-2:])
    )


def test_invalid_downloads_are_skipped_entirely(spark):
    downloads_df = downloads(
        spark,
        download_row(1, VALID_CSV, error_message="timed out"),
        download_row(2, "Date,Close,Volume\n"),
        download_row(3, VALID_CSV + "2026-06-02,1."),
        download_row(4, VALID_CSV),
    )
    outcomes = values(inspect_downloads(downloads_df), "outcome", by=["download_id"])
    assert outcomes == ["FAILED", "EMPTY", "MALFORMED", "LOADED"]
    assert values(parse_downloads(downloads_df), "download_id") == [4]


def test_parses_exactly_the_records_of_loaded_downloads(spark):
    bodies = map("".join, product(["", "x", ",", "\n", "\r", "\r\n"], repeat=5))
    cases = enumerate(product([None, *sorted(set(bodies))], [0, 2]))
    downloads_df = downloads(
        spark,
        *(download_row(n, body, header_lines=count) for n, (body, count) in cases),
    )
    loaded = inspect_downloads(downloads_df).filter("outcome = 'LOADED'")
    expected = values(loaded.select("download_id", explode("records")), "download_id")
    assert expected
    assert values(parse_downloads(downloads_df), "download_id") == expected


def test_prices_and_extra_numeric_columns_parse_identically(spark):
    cells = ["".join(parts) for parts in product(["", *"+-.e07"], repeat=4)]
    cells += [
        "1e999",
        "-1E999",
        "1e-999",
        "4.9e-324",
        "1.7976931348623157e308",
        "inf",
        "0x10",
    ]
    cells += [
        "9007199254740993",
        "14.210000038146973",
        "1e" + "9" * 40,
        "\t1",
        "\u0661",
        "1f",
    ]
    downloads_df = downloads(
        spark, download_row(1, "Close,Text\n" + "\n".join(f"{c},{c}" for c in cells))
    )
    prices = (
        parse_downloads(downloads_df)
        .select("close", parse_price_cell(col("extra_cells.text")))
        .collect()
    )
    assert len(prices) == len(cells)
    assert [repr(close) for close, _ in prices] == [repr(extra) for _, extra in prices]


def test_required_column_is_missing_only_if_no_usable_download_has_it(spark):
    downloads_df = downloads(
        spark,
        download_row(1, "Date\n2026-06-01"),
        download_row(2, "Close\n1.5"),
        download_row(3, VALID_CSV, error_message="timed out"),
    )
    assert {"date", "close", "volume"} - set(landed_prices(downloads_df).columns) == {
        "volume"
    }


def test_raises_when_no_downloads_are_usable(spark):
    with pytest.raises(NoUsableDownloads):
        landed_prices(downloads(spark, download_row(1, None)))


def test_landing_folder_symbols_come_from_partition_directories(spark, tmp_path):
    for symbol in ("0700", "A.B"):
        (tmp_path / f"symbol={symbol}").mkdir()
        body = VALID_CSV.replace("\n", f"\n,{symbol},{symbol}\n", 1)
        (tmp_path / f"symbol={symbol}" / "prices.csv").write_text(body)
    prices = landed_prices(read_landing_folder(spark, str(tmp_path), header_lines=2))
    assert values(prices, "symbol", "close") == [("0700", 1.5), ("A.B", 1.5)]
