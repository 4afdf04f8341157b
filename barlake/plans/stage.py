"""Shared stage logic: step tracking, JSON reports on success or failure, and idempotent reruns."""

import json
import logging
import time
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from barlake.quality.validation import FAILED, SUCCESS, ValidationResult
from barlake.sources.files import escape_glob
from barlake.sources.lake import DATASETS, Lake, Run

logger = logging.getLogger(__name__)

PIPELINE_NAME = "barlake"

DURATION = "ingestion_duration_seconds"

# Run time of the nightly downloads contained in the input tables.
TABLES_RUN_TIME = datetime(2026, 6, 30, 23, tzinfo=UTC)

Report = dict[str, Any]


class StageFailed(RuntimeError):
    """Raised when a stage fails at ``step``, after writing its FAILED report; chains the cause."""

    def __init__(self, layer: str, step: str | None, reason: Exception) -> None:
        super().__init__(f"the {layer} stage failed at step {step!r}: {reason}")
        self.layer = layer
        self.step = step


class Stage:
    """The execution of a single layer within a pipeline run."""

    def __init__(self, lake: Lake, layer: str, run_time: datetime) -> None:
        self.layer = layer
        self.run = Run(run_time)
        self.step: str | None = None
        self._report_path = lake.report_path(layer, self.run)

    def enter(self, step: str) -> None:
        """Log the start of ``step`` and record it as the current step for the report."""
        logger.info("%s: %s", self.layer, step)
        self.step = step

    def require(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Select the required ``columns``, raising a ``ValueError`` that lists any missing ones."""
        if missing := [name for name in columns if name not in df.columns]:
            raise ValueError(
                f"the input of the {self.layer} stage lacks {', '.join(missing)}"
            )
        return df.select(*columns)

    def log_rows(self, **counts: int) -> None:
        """Log each named row count."""
        for name, count in counts.items():
            logger.info("%s: %s rows: %d", self.layer, name, count)

    def execute(self, run_steps: Callable[[], ValidationResult]) -> Report:
        """Call ``run_steps`` and write the report, unless this run already completed the stage."""
        if existing_report := self._finished_report():
            logger.info("%s: already finished for run %s", self.layer, self.run.stamp)
            return existing_report
        start_time = time.monotonic()
        try:
            validation = run_steps()
        except Exception as error:
            self._store(self._report(FAILED, ValidationResult(FAILED, {})))
            raise StageFailed(self.layer, self.step, error) from error
        report = self._report(SUCCESS, validation)
        if "metrics" in report:
            report["metrics"][DURATION] = time.monotonic() - start_time
        self._store(report)
        return report

    def _report(self, pipeline_status: str, validation: ValidationResult) -> Report:
        return {
            "pipeline": PIPELINE_NAME,
            "layer": self.layer,
            "execution_timestamp": self.run.time.isoformat(),
            "current_step": self.step,
            "pipeline_status": pipeline_status,
            "status": validation.status,
            **validation.sections,
        }

    def _store(self, report: Report) -> None:
        self._report_path.write_text(json.dumps(report, indent=4))
        logger.info("%s: %s, see %s", self.layer, report["status"], self._report_path)

    def _finished_report(self) -> Report | None:
        """Return the stored report if the stage completed successfully, otherwise None.

        The report is written last, so a valid, successful one serves as the completion marker.
        """
        if not self._report_path.exists():
            return None
        try:
            report = json.loads(self._report_path.read_text())
        except json.JSONDecodeError:
            return None
        return report if report.get("pipeline_status") == SUCCESS else None


def read_report(lake: Lake, layer: str, run_time: datetime, schema: str) -> DataFrame:
    """Read a stored report as a single-row DataFrame with the given ``schema``."""
    path = escape_glob(lake.report_path(layer, Run(run_time)))
    return lake.spark.read.json(path, schema=schema, multiLine=True)


def read_metrics(
    lake: Lake, layer: str, run_time: datetime, metrics_schema: str, *extra_cols: Column
) -> DataFrame:
    """Flatten a stored report to one row: status, metrics, ``extra_cols``, date range, duration."""
    schema = f"""
        status string,
        metrics struct<{metrics_schema}, {DURATION} double>,
        date_range struct<min_trade_date date, max_trade_date date>"""
    return read_report(lake, layer, run_time, schema).select(
        "status",
        *(f"metrics.{name}" for name in StructType.fromDDL(metrics_schema).names),
        *extra_cols,
        "date_range.*",
        f"metrics.{DURATION}",
    )


def read_stage_outcome(lake: Lake, layer: str, run_time: datetime) -> DataFrame:
    """Return one row with a stage's reported status and the number of rows it wrote."""
    schema = """
        layer string, pipeline_status string, status string, current_step string,
        missing_columns array<string>"""
    run = Run(run_time)
    rows_written = sum(
        lake.read_run(dataset, run).count()
        for dataset in DATASETS
        if dataset.layer == layer and lake.has_run(dataset, run)
    )
    return (
        read_report(lake, layer, run_time, schema)
        .withColumnRenamed("pipeline_status", "run_status")
        .withColumn("rows_written", lit(rows_written).cast("bigint"))
    )
