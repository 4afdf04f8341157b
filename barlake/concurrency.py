"""Parallelism helpers for improving cluster utilisation."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")


def run_in_parallel(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run actions concurrently so that straggler tasks don't leave the cluster idle.

    Actions inherit the caller's job group and tags. All finish before this returns or raises.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Rebalance a batch DataFrame before expensive parsing if it has fewer input files than cores.

    Text compresses so well that a file assigned to a single task can take minutes to parse.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.isStreaming or len(df.inputFiles()) >= num_cores
        else df.hint("rebalance")
    )
