"""Tests for quality report monitoring. All reports, including the corrupted ones, are synthetic."""

from barlake.monitoring.chains import chain_resume_points
from barlake.monitoring.drift import report_row_count_anomalies, report_schema_changes
from barlake.monitoring.reports import report_history
from tests.builders import day, night, report, values

SUCCESS_REPORT_BODY = {"pipeline_status": "SUCCESS"}


def make_nightly_reports(*bodies):
    return [report(n, "bronze", night(n), body) for n, body in enumerate(bodies)]


def test_malformed_or_non_object_json_is_marked_unreadable(run):
    valid = '{"status": "SUCCESS"}'
    bodies = [
        valid[:-1],
        valid + "x",
        valid + "]",
        f"[{valid}]",
        "{'status': 1}",
        "7",
        "[" * 5000,
    ]
    history = run(report_history, run_reports=make_nightly_reports(*bodies))
    assert values(history, "status") == ["UNREADABLE"] * len(bodies)


def test_valid_json_edge_cases_preserve_status(run):
    edge_cases = [
        '{"a": 1, "a": 2}',
        '{"rows_ingested": 1e999}',
        '{"rows_ingested": ' + "9" * 60 + "}",
        '{"a": "\\u0000\\ud83d"}',
        "[" * 50 + "]" * 50,
    ]
    bodies = [
        f'{{"metrics": {metrics}, "status": "WARNING"}}' for metrics in edge_cases
    ]
    history = run(report_history, run_reports=make_nightly_reports(*bodies))
    assert (
        values(history, "status", "row_count", by=["started_at"])
        == [("WARNING", None)] * 5
    )


def test_type_mismatches_become_null_and_gold_missing_columns_are_flattened(run):
    body = {
        "status": 1,
        "metrics": {"rows_ingested": "5", "missing_assets": []},
        "missing_columns": {"ranking": ["b", "a"], "alerts": []},
    }
    (row,) = run(report_history, run_reports=make_nightly_reports(body)).collect()
    assert (row.status, row.row_count, row.missing_assets) == (None, None, [])
    assert row.missing_columns == ["ranking.a", "ranking.b"]


def test_bronze_rerun_marks_same_night_gold_stale(run):
    minute_offsets = {"bronze": 0, "silver": 50, "gold": 70}
    rows = [
        report((n, layer), layer, night(n, minutes=offset), SUCCESS_REPORT_BODY)
        for n in (0, 2)
        for layer, offset in minute_offsets.items()
    ]
    rows.append(report("again", "bronze", night(2, hours=5), SUCCESS_REPORT_BODY))
    resume_points = run(chain_resume_points, run_reports=rows)
    assert values(resume_points, "night", "reports", "resume_from", "stale_gold") == [
        (day(0), 3, None, False),
        (day(1), 0, "bronze", False),
        (day(2), 4, "silver", True),
    ]


def test_flags_row_counts_deviating_over_25_percent_from_trailing_seven_run_median(run):
    counts = [100, 100, 100, 100, 100, 100, 900, 125, 74]
    rows = make_nightly_reports(
        *({"metrics": {"rows_ingested": count}} for count in counts)
    )
    anomalies = run(report_row_count_anomalies, run_reports=rows)
    assert values(anomalies, "row_count", "baseline", "direction") == [(74, 100, "LOW")]


def test_schema_changes_are_detected_across_reports_without_dtypes(run):
    before = {"close": "double", "volume": "bigint"}
    after = {"volume": "double", "open": "double"}
    rows = make_nightly_reports(
        {"schema": {"dtypes": before}},
        SUCCESS_REPORT_BODY,
        {"schema": {"dtypes": after}},
    )
    assert values(
        run(report_schema_changes, run_reports=rows), "column_name", "change_type"
    ) == [
        ("close", "DROPPED"),
        ("open", "ADDED"),
        ("volume", "RETYPED"),
    ]
