"""Expose the lake as temporary views for ad hoc SQL queries."""

from barlake.monitoring.reports import flatten_reports, read_lake_reports
from barlake.operators.bars import select_best_bars
from barlake.operators.features import add_features
from barlake.sources.lake import BRONZE, DATASETS, Lake


def register_views(lake: Lake) -> list[str]:
    """Register a temporary view for each dataset in the lake and return the view names.

    In addition to ``bronze``, ``silver``, ``asset_ranking`` and ``market_alerts``, this registers
    ``reports`` and the two intermediate results that silver does not persist, ``best_bars`` and
    ``market_features``. Views only see files that exist at registration; re-register after a run.
    """
    views = {
        dataset.name: lake.read(dataset) for dataset in DATASETS if lake.holds(dataset)
    }
    if BRONZE.name in views:
        views["best_bars"] = select_best_bars(views[BRONZE.name])
        views["market_features"] = add_features(views["best_bars"])
    views["reports"] = flatten_reports(read_lake_reports(lake))
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
