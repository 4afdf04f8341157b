"""Split bronze into valid rows and quarantined rows tagged with the rules they violate."""

import operator
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    greatest,
    isnull,
    least,
    trim,
    when,
)

from barlake.concurrency import run_in_parallel
from barlake.sources.tables import Tables, write_table
from barlake.sources.workspace import scratch_folder


class QuarantineResult(NamedTuple):
    """The two output tables, which together contain every input row."""

    valid: DataFrame
    quarantined: DataFrame


def quarantine_rules() -> dict[str, Column]:
    """Map each quarantine reason to its condition; a null result is not a violation."""
    return {
        "NO_SYMBOL": isnull("symbol") | (trim("symbol") == ""),
        "NO_DATE": isnull("date"),
        "NO_CLOSE": isnull("close"),
        "NO_VOLUME": isnull("volume"),
        "BAD_PRICE": least("open", "high", "low", "close") <= 0,
        "BAD_VOLUME": col("volume") < 0,
        "BAD_RANGE": (greatest("open", "close", "low") > col("high"))
        | (least("open", "close") < col("low")),
    }


def quarantine_invalid_bars(bronze: DataFrame, output_dir: str) -> QuarantineResult:
    """Write ``valid`` and ``quarantined`` under ``output_dir``, and verify the total row count."""
    rules = quarantine_rules()
    is_invalid = reduce(operator.or_, rules.values()).eqNullSafe(True)
    reasons = array_compact(
        array(*(when(condition, name) for name, condition in rules.items()))
    )
    outputs = {
        "valid": bronze.filter(~is_invalid),
        "quarantined": bronze.filter(is_invalid).withColumn("reasons", reasons),
    }
    spark = bronze.sparkSession
    writes = [
        partial(write_table, df, f"{output_dir}/{name}") for name, df in outputs.items()
    ]
    result = QuarantineResult(*run_in_parallel(spark, writes))

    input_count, *output_counts = run_in_parallel(
        spark, [df.count for df in (bronze, *result)]
    )
    if sum(output_counts) != input_count:
        raise RuntimeError(
            f"{output_dir} holds {sum(output_counts)} rows, but the input has {input_count}"
        )
    return result


def bar_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate the bronze table, write both outputs and return the quarantined rows.

    Consumers that cannot tolerate invalid prices read the valid table; no rows are discarded.
    """
    target = target or scratch_folder(spark, "screened_bars")
    quarantined = quarantine_invalid_bars(
        Tables(spark, data_dir).bronze, target
    ).quarantined
    return quarantined.select(
        "symbol",
        "date",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "ingestion_timestamp",
        "reasons",
    )
