"""Exact medians and percentiles for groups of any size.

Spark's ``percentile`` buffers all values of a group in one task's memory. This module instead uses
a histogram to find the narrow bins containing the target ranks, ranks only the values in those
bins with a distributed sort, and selects the target ranks with a regular aggregation::

    candidates = select_percentile_candidates(df, "seconds", ["layer"])
    candidates.groupBy("layer").agg(exact_median("seconds"))
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, log1p, rint, signum, when

from barlake.operators.joins import broadcast_if_small, null_safe_join
from barlake.operators.numbering import number_rows

# Bins are logarithmic, with a relative width of about 3% for magnitudes down to _MIN_MAGNITUDE.
# Fewer than 50,000 bins cover all doubles, which bounds the histogram size per group.
_BIN_WIDTH = 0.03
_MIN_MAGNITUDE = 1e-3


def select_percentile_candidates(
    df: DataFrame, value_col: str, by: Sequence[str], percents: Sequence[int] = (50,)
) -> DataFrame:
    """Select the non-null values near each group's requested percentiles.

    Aggregate the result with ``exact_median`` or ``exact_percentile``. ``df`` is scanned several
    times, so materialize it with ``pin`` if it is expensive to compute.
    """
    magnitude = log1p(F.abs(value_col) / _MIN_MAGNITUDE) / _BIN_WIDTH
    binned = df.dropna(subset=value_col).select(
        *by, value_col, rint(signum(value_col) * magnitude).alias("_bin")
    )
    target_bins = broadcast_if_small(_find_percentile_bins(binned, by, percents))
    bin_key = [*by, "_bin"]
    ranked = number_rows(
        null_safe_join(binned, target_bins, bin_key), [value_col], "_nth", by=bin_key
    )
    return ranked.select(
        *by, value_col, (col("_below") + col("_nth")).alias("_nth"), "_of"
    )


def exact_median(value_col: str) -> Column:
    """Return a group's median: the middle value, or the mean of the two middle values."""
    is_middle = F.abs(2 * col("_nth") - col("_of") - 1) <= 1
    return avg(when(is_middle, col(value_col)))


def exact_percentile(value_col: str, percent: int) -> Column:
    """Return a group's nearest-rank percentile.

    This is the smallest value with at least ``percent`` percent of the group at or below it.
    """
    return F.min(when(col("_nth") * 100 >= col("_of") * percent, col(value_col)))


def _find_percentile_bins(
    binned: DataFrame, by: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Find the bins that contain or border a percentile, with the count of values below each."""
    group_window = Window.partitionBy(*by)
    histogram = binned.groupBy(*by, "_bin").count()
    bins = histogram.withColumns(
        {
            "_below": F.sum("count").over(group_window.orderBy("_bin")) - col("count"),
            "_of": F.sum("count").over(group_window),
        }
    )
    start = 100 * col("_below")
    end = 100 * (col("_below") + col("count"))
    conditions = ((col("_of") * percent).between(start, end) for percent in percents)
    return bins.filter(reduce(operator.or_, conditions)).drop("count")
