"""Tests for mixed-schema Parquet, lake appends, keyed tables and the shared checkpoint directory."""

from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barlake.sources import mixed_parquet
from barlake.sources.files import StoragePath
from barlake.sources.keyed_table import KeyedTable
from barlake.sources.lake import BRONZE, RANKING, Lake, Run
from barlake.sources.mixed_parquet import read_mixed_parquet
from barlake.sources.workspace import pin, scratch_folder, shared_folder
from tests.builders import day, night, values


def numbers(spark, *ids):
    return spark.createDataFrame(pa.table({"id": pa.array(ids, pa.int64())}))


def make_key_value_df(spark, pairs):
    return spark.createDataFrame(list(pairs.items()), "key string, value int")


@pytest.fixture
def mixed_folder(tmp_path):
    """Write three Parquet files that differ in columns, column order, numeric and temporal types."""
    timestamps_ns = pa.array([night(2)], pa.timestamp("ns", "UTC"))
    files = {
        "ingestion_date=2026-06-01/a 1.parquet": {"date": [day(0)], "volume": [1]},
        "ingestion_date=2026-06-01/b.parquet": {
            "volume": [2.5],
            "date": [night(1)],
            "extra": [7],
        },
        "ingestion_date=2026-06-02/c.parquet": {"date": timestamps_ns},
    }
    for name, columns in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        pq.write_table(pa.table(columns), tmp_path / name)
    return str(tmp_path)


def assert_schemas_merged(df):
    assert values(df, "date", "volume", "extra", "ingestion_date") == [
        (datetime(2026, 6, 1, tzinfo=UTC), 1.0, None, day(0)),
        (night(1), 2.5, 7, day(0)),
        (night(2), None, None, day(1)),
    ]


@pytest.mark.parametrize("few_footers", [100, 1])
def test_mixed_schema_files_are_unioned_by_name(spark, mixed_folder, few_footers):
    original_conf = spark.conf.getAll
    assert_schemas_merged(
        read_mixed_parquet(spark, mixed_folder, few_footers=few_footers)
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("arrow_reaches", [True, False])
def test_many_footers_are_read_on_executors_for_any_filesystem(
    spark, tmp_path, arrow_reaches
):
    for file_index in range(300):
        partition_dir = (
            tmp_path / "team's [1]" / f"ingestion_date={day(file_index // 40)}"
        )
        partition_dir.mkdir(parents=True, exist_ok=True)
        volume = file_index if file_index < 130 else float(file_index)
        pq.write_table(
            pa.table({"volume": [volume]}), partition_dir / f"{file_index} %.parquet"
        )

    with (
        patch.object(mixed_parquet, "_arrow_reaches", return_value=arrow_reaches),
        patch.object(StoragePath, "read_tail", side_effect=AssertionError),
        patch.object(pq, "read_metadata", side_effect=AssertionError),
    ):
        df = read_mixed_parquet(spark, str(tmp_path / "team's [1]"))
    assert values(df, "volume", "ingestion_date") == [
        (n, day(n // 40)) for n in range(300)
    ]


def test_lake_managed_files_skip_footer_inspection(spark, lake):
    lake.append(BRONZE, numbers(spark, 1), Run(night(0)))
    lake.append(BRONZE, spark.sql("SELECT 2.5D AS id"), Run(night(1)))
    with patch.object(mixed_parquet, "_describe_footer", side_effect=AssertionError):
        assert values(lake.read(BRONZE), "id", "ingestion_date") == [
            (1, day(0)),
            (2.5, day(1)),
        ]


def test_append_is_idempotent_per_run_within_a_partition(spark, lake):
    first_run = Run(night(0))
    second_run = Run(night(0, minutes=5))
    lake.append(BRONZE, numbers(spark, 1, 2), first_run)
    assert values(lake.append(BRONZE, numbers(spark, 3), second_run), "id") == [3]
    assert values(lake.append(BRONZE, numbers(spark, 9), first_run), "id") == [1, 2]
    assert values(lake.read(BRONZE), "id") == [1, 2, 3]
    assert lake.days(BRONZE) == [day(0)]


def test_uncommitted_append_is_not_visible(spark, lake):
    lake.append(BRONZE, numbers(spark, 1), Run(night(0)))
    with patch.object(StoragePath, "write_text", side_effect=OSError), pytest.raises(
        OSError
    ):
        lake.append(BRONZE, numbers(spark, 2), Run(night(1)))
    assert values(lake.read(BRONZE), "id") == [1]

    lake.append(BRONZE, numbers(spark, 3), Run(night(1)))
    assert values(lake.read(BRONZE), "id") == [1, 3]


@pytest.mark.parametrize("next_run", [None, night(0, minutes=5), night(1)])
def test_append_interrupted_between_file_moves_is_fully_recovered(
    spark, lake, next_run
):
    lake.append(BRONZE, numbers(spark, 9), Run(night(0)))
    run = Run(night(0, minutes=5))
    original_move_to = StoragePath.move_to

    def move_one_data_file(source, target):
        if str(source).endswith(".parquet") and "part-00000" not in str(source):
            raise OSError
        original_move_to(source, target)

    with patch.object(StoragePath, "move_to", move_one_data_file), pytest.raises(
        OSError
    ):
        lake.append(BRONZE, spark.range(3, numPartitions=3), run)
    reopened_lake = Lake(spark, str(lake.root))
    if next_run:
        reopened_lake.append(BRONZE, numbers(spark, 10), Run(next_run))
    assert values(reopened_lake.read(BRONZE), "id") == [0, 1, 2, 9] + [10] * (
        next_run == night(1)
    )


def test_missing_dataset_raises_but_empty_dataset_is_readable(spark, lake):
    with pytest.raises(FileNotFoundError):
        lake.read(BRONZE)
    lake.append(BRONZE, numbers(spark), Run(night(0)))
    assert values(lake.read(BRONZE), "id") == []


def test_attach_history_is_idempotent_and_does_not_copy_data(spark, lake, tmp_path):
    history_path = str(tmp_path / "history.parquet")
    pq.write_table(pa.table({"id": [1], "ingestion_date": [day(-1)]}), history_path)
    for _ in range(2):
        lake.attach_history(BRONZE, history_path, "history")
    lake.import_history(BRONZE, spark.read.parquet(history_path), "history")
    lake.append(BRONZE, numbers(spark, 2), Run(night(0)))

    assert values(lake.read(BRONZE), "id", "ingestion_date") == [
        (1, day(-1)),
        (2, day(0)),
    ]
    assert lake.days(BRONZE) == [day(0)]
    with pytest.raises(ValueError, match="gold"):
        lake.attach_history(RANKING, history_path, "history")


def test_keyed_table_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key string, value int", ["key"], max_change_sets=2
    )
    expected = {}
    for changes in ({"a": 1, None: 1}, {"a": 2}, {"a": 3, "b": 3}, {None: 4}, {}):
        table.upsert(make_key_value_df(spark, changes))
        expected |= changes
        assert dict(table.read().collect()) == expected
    assert table.version == 4


def test_upserts_and_compactions_do_not_rewrite_other_partitions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key string, value int", ["key"], F.ascii("key"), 2
    )
    table.upsert(make_key_value_df(spark, {"a": 0, "b": 0}))
    partition_b_files = table.read(partitions=[ord("b")]).inputFiles()
    for value in range(1, 5):
        table.upsert(make_key_value_df(spark, {"a": value}))

    assert sorted(table.read("version").collect()) == [("a", 4, 4), ("b", 0, 0)]
    assert (
        table.read_beside(make_key_value_df(spark, {"b": 9, "c": 9})).inputFiles()
        == partition_b_files
    )
    assert len(table.read().inputFiles()) == 4


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key string, value int", ["key"])
    table.upsert(make_key_value_df(spark, {"a": 1}))
    with patch.object(StoragePath, "write_text", side_effect=OSError), pytest.raises(
        OSError
    ):
        table.upsert(make_key_value_df(spark, {"a": 2, "b": 2}))
    assert dict(table.read().collect()) == {"a": 1}


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpointed_df = pin(spark.range(3))

    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3
    assert checkpoint_dir in scratch_folder(spark, "anything")


def test_spark_conf_overrides_existing_checkpoint_dir(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    assert spark.conf.get("spark.checkpoint.dir") in shared_folder(spark)
    assert shared_folder(spark) == shared_folder(spark)


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
