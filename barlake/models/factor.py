"""Extract the market factor: the first principal component of all assets' returns.

The return matrix has one row per asset and one column per date, and only the row count scales with
the lake. Executors multiply their rows locally, so only a few date-indexed vectors are exchanged.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exists, explode, lit

from barlake.operators.bars import daily_returns
from barlake.operators.series import SeriesBatch, pack_series, iter_series_batches
from barlake.shipping import register_module_by_value
from barlake.sources.tables import Tables
from barlake.sources.workspace import pin

register_module_by_value(__name__)

# Number of elements in the dates-by-vectors block that each task receives and returns.
BLOCK_CELLS = 250_000

_MIN_VECTORS = 8
_RESIDUAL_TOLERANCE = 1e-11


def extract_market_factor(
    returns: DataFrame, block_cells: int = BLOCK_CELLS, max_passes: int = 500
) -> DataFrame:
    """Compute each asset's factor ``loading`` (-1 to 1) and the factor's explained variance ratio.

    Return vectors are zero-filled on missing dates and scaled to unit length, so assets are
    weighted equally. Assets with only zero returns are excluded. The sign is chosen so that the
    loadings have a non-negative sum. Raises ``ArithmeticError`` if the factor does not converge
    within ``max_passes`` over the returns.
    """
    has_nonzero_return = exists("daily_return", lambda value: value != 0)
    series = pin(pack_series(returns, "daily_return").filter(has_nonzero_return))
    dates = series.select(explode("trade_date").alias("day")).distinct()
    days = np.sort(dates.toArrow()["day"].cast(pa.int32()).to_numpy())
    factor = (
        _compute_leading_eigenvector(series, days, block_cells, max_passes)
        if len(days)
        else np.zeros(0)
    )

    schema = "symbol string, return_days bigint, loading double"
    loadings = pin(
        series.mapInArrow(partial(_project, days=days, factor=factor), schema)
    )
    loading_sum, explained_share = loadings.agg(
        F.sum("loading"), avg(col("loading") ** 2)
    ).first()
    sign = -1 if loading_sum and loading_sum < 0 else 1
    return loadings.withColumns(
        {
            "loading": sign * col("loading"),
            "explained_share": lit(explained_share).cast("double"),
        }
    )


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market factor loading of each asset in the bronze table.

    An alert on an asset with a high loading is likely market-wide rather than asset-specific.
    """
    return extract_market_factor(daily_returns(Tables(spark, data_dir).bronze))


def _compute_leading_eigenvector(
    series: DataFrame, days: np.ndarray, block_cells: int, max_passes: int
) -> np.ndarray:
    """Compute the leading eigenvector of the Gram matrix by subspace iteration.

    For up to 500 dates the default block spans the full space, so a single pass is exact.
    """
    num_vectors = min(len(days), max(_MIN_VECTORS, block_cells // len(days)))
    product = np.random.default_rng(0).standard_normal((len(days), num_vectors))
    for _ in range(max_passes):
        basis, _ = np.linalg.qr(product)
        product = _apply_gram(series, days, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        eigenvalue = eigenvalues[-1]
        eigenvector = eigenvectors[:, -1]
        factor = basis @ eigenvector
        if (
            np.linalg.norm(product @ eigenvector - eigenvalue * factor)
            <= _RESIDUAL_TOLERANCE * eigenvalue
        ):
            return factor
    raise ArithmeticError(
        f"the market factor has not settled after {max_passes} passes"
    )


def _apply_gram(series: DataFrame, days: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Compute ``X.T @ X @ basis``, where the rows of X are the assets' unit return vectors."""
    partial_sums = series.mapInArrow(
        partial(_partial_gram, days=days, basis=basis), "cell bigint, value double"
    )
    cells = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return cells.sort_by("cell")["value"].to_numpy().reshape(basis.shape)


def _partial_gram(
    batches: Iterator[pa.RecordBatch], days: np.ndarray, basis: np.ndarray
) -> Iterator[pa.RecordBatch]:
    product = np.zeros_like(basis)
    for _, vectors in _unit_vectors(batches, days):
        product += vectors.T @ (vectors @ basis)
    yield pa.record_batch({"cell": np.arange(product.size), "value": product.ravel()})


def _project(
    batches: Iterator[pa.RecordBatch], days: np.ndarray, factor: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for series, vectors in _unit_vectors(batches, days):
        columns = [
            series.rows["symbol"],
            pa.array(series.lengths),
            pa.array(vectors @ factor),
        ]
        yield pa.record_batch(columns, ["symbol", "return_days", "loading"])


def _unit_vectors(
    batches: Iterator[pa.RecordBatch], days: np.ndarray
) -> Iterator[tuple[SeriesBatch, np.ndarray]]:
    for series in iter_series_batches(batches):
        vectors = np.nan_to_num(series.matrix("daily_return", days))
        yield series, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
