"""Tests that streaming results match batch results regardless of arrival order or restarts."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from barlake.queries import table_queries
from barlake.sql_definitions import load_sql_definition
from barlake.streaming.chains import stream_chain_latency
from barlake.streaming.deliveries import stream_delivery_spells
from barlake.streaming.gold import (
    notification_table,
    stream_leaderboard,
    stream_new_alerts,
)
from tests.builders import (
    make_arrow_table,
    day,
    bronze_row,
    night,
    report,
    snapshot_row,
    values,
)
from tests.comparison import assert_same_rows, run_sql

STREAMED_TABLES = {
    "stream_bronze_ingest": "price_downloads",
    "stream_best_bars": "market_data_raw",
    "stream_latest_snapshot": "market_data_raw",
    "stream_quality_windows": "market_data_raw",
    "stream_delivery_spells": "market_data_raw",
    "stream_new_alerts": "snapshot_archive",
    "stream_leaderboard": "snapshot_archive",
    "stream_chain_latency": "run_reports",
}


class StreamRunner:
    """Test harness that restarts a streaming query for each new input file."""

    def __init__(self, spark, base_dir: Path, query):
        self.target = base_dir / "job"
        self._table = STREAMED_TABLES[query.__name__]
        self._inbox = base_dir / f"{self._table}.parquet"
        self._inbox.mkdir()
        self._run = lambda: query(spark, str(base_dir), str(self.target))

    def receive(self, rows):
        table = make_arrow_table(self._table, rows) if isinstance(rows, list) else rows
        pq.write_table(
            table, self._inbox / f"{len(list(self._inbox.iterdir()))}.parquet"
        )
        return self._run()

    def forget_commit(self, batch_id: int):
        """Delete a batch's commit files to simulate a crash between its write and its commit."""
        for name in (f"{batch_id}", f".{batch_id}.crc"):
            (self.target / "checkpoint" / "commits" / name).unlink()


def test_every_stream_is_covered():
    assert STREAMED_TABLES.keys() == {
        name for name in table_queries() if name.startswith("stream")
    }


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_after_out_of_order_input_and_crash(
    spark, awkward_dir, tmp_path, name
):
    source_table = pq.read_table(f"{awkward_dir}/{STREAMED_TABLES[name]}.parquet")
    first_idx, second_idx, third_idx = np.array_split(
        np.random.default_rng(3).permutation(len(source_table)), 3
    )
    runner = StreamRunner(spark, tmp_path, table_queries()[name])

    runner.receive(source_table.take(first_idx))
    runner.receive(source_table.take(second_idx))
    runner.forget_commit(1)
    assert_same_rows(
        runner.receive(source_table.take(third_idx)),
        run_sql(load_sql_definition(name), awkward_dir),
    )


def test_late_record_merges_two_session_windows(spark, tmp_path):
    runner = StreamRunner(spark, tmp_path, stream_delivery_spells)
    assert (
        runner.receive([bronze_row("A", day(0), at=night(n)) for n in (0, 3)]).count()
        == 2
    )
    sessions = runner.receive([bronze_row("A", day(0), at=night(0, hours=36))])
    assert values(sessions, "spell_start", "spell_end", "row_count") == [
        (night(0), night(3), 3)
    ]


def test_alert_is_logged_by_first_batch_that_raises_it(spark, tmp_path):
    runner = StreamRunner(spark, tmp_path, stream_new_alerts)
    runner.receive([snapshot_row(return_30d=0.15)])
    runner.receive([snapshot_row(return_30d=0.16), snapshot_row(return_30d=0.25)])
    notifications = notification_table(spark, str(runner.target)).read(
        version_column="batch"
    )
    assert values(notifications, "batch", "severity") == [(0, "MEDIUM"), (1, "HIGH")]


def test_asset_enters_leaderboard_when_leader_drops_out(spark, tmp_path):
    runner = StreamRunner(spark, tmp_path, stream_leaderboard)
    runner.receive([snapshot_row(str(n), return_30d=float(n)) for n in range(21)])
    leaderboard = runner.receive(
        [snapshot_row("20", filed=1, return_30d=-1.0), snapshot_row("5", filed=-1)]
    )
    assert values(leaderboard, "symbol", by=["rank_position"]) == [
        str(n) for n in reversed(range(20))
    ]


def test_gold_and_bronze_reports_are_joined_regardless_of_arrival_order(
    spark, tmp_path
):
    def make_success_report(layer, minutes):
        return report(
            minutes, layer, night(0, minutes=minutes), {"pipeline_status": "SUCCESS"}
        )

    runner = StreamRunner(spark, tmp_path, stream_chain_latency)
    runner.receive(
        [
            make_success_report("gold", 60),
            make_success_report("bronze", 500),
            make_success_report("bronze", 900),
        ]
    )
    latency_df = runner.receive(
        [make_success_report("bronze", 0), make_success_report("gold", 560)]
    )
    assert values(latency_df, "latency_seconds", by=["started_at"]) == [
        3600,
        3600,
        None,
    ]
