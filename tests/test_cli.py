"""End-to-end CLI tests, from input tables to SQL queries on the lake."""

import pytest

from barlake import cli
from barlake.plans.stage import StageFailed
from barlake.queries import table_queries
from barlake.session import get_or_create_session
from tests.builders import day, bronze_row, snapshot_row, values, write_tables
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture
def barlake(spark, capsys):
    """Provide a function that runs a CLI command on the test Spark session and returns stdout."""

    def run_cli(*args):
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run_cli


def test_existing_session_config_overrides_defaults(spark):
    assert get_or_create_session() is spark
    assert spark.conf.get("spark.sql.session.timeZone") == "Asia/Kathmandu"
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_daily_pipeline_from_landing_files_to_sql(spark, barlake, tmp_path):
    tables_dir = write_tables(
        tmp_path / "tables",
        market_data_raw=[bronze_row("A", day(0), 10.0)],
        snapshot_archive=[snapshot_row("OLD")],
    )
    landing_dir = tmp_path / "landing" / "symbol=A"
    landing_dir.mkdir(parents=True)
    # Synthetic download data.
    (landing_dir / "prices.csv").write_text("Date,Close,Volume\n2026-06-02,15,7")
    lake_args = ["--lake", tmp_path / "lake"]

    barlake("attach", *lake_args, "--tables", tables_dir)
    daily_args = [
        "--run-time",
        "2026-06-02T20:00-03:00",
        "--landing",
        landing_dir.parent,
    ]
    barlake("daily", *lake_args, "--tables", tables_dir, *daily_args)
    barlake(
        "sql",
        "SELECT * FROM asset_ranking",
        *lake_args,
        "--output",
        tmp_path / "answer"
    )

    result_df = spark.read.parquet(str(tmp_path / "answer"))
    assert values(result_df, "symbol", "return_1d") == [("A", 0.5), ("OLD", None)]
    assert "ingestion_report_20260602_230000" in barlake(
        "sql", "SELECT * FROM reports", *lake_args
    )
    assert "sma_30: double" in barlake("preview", "silver", *lake_args)
    assert "asset_ranking" in barlake("inventory", *lake_args)


def test_query_writes_result_to_output_path(spark, barlake, sample_dir, tmp_path):
    barlake(
        "query",
        "market_alerts",
        "--tables",
        sample_dir,
        "--output",
        tmp_path / "alerts",
    )
    output_df = spark.read.parquet(str(tmp_path / "alerts"))
    assert_same_rows(output_df, run_sql("{{market_alerts}}", sample_dir))


def test_streaming_query_writes_checkpoint_to_target(barlake, sample_dir, tmp_path):
    path_args = ["--tables", sample_dir, "--target", tmp_path]
    barlake("query", "stream_new_alerts", *path_args)
    assert (tmp_path / "checkpoint" / "commits" / "0").exists()
    with pytest.raises(SystemExit):
        barlake("query", "market_alerts", *path_args)


def test_failed_stage_raises_error(barlake, tmp_path):
    with pytest.raises(StageFailed, match="Silver data loading"):
        barlake("gold", "--lake", tmp_path)


def test_list_shows_every_query_with_description(barlake):
    descriptions = dict(line.split(": ", 1) for line in barlake("list").splitlines())
    assert descriptions.keys() == table_queries().keys()
