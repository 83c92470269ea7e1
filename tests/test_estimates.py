"""Tests that estimates stay within error bounds and models beat baselines on holdout data."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from statistics import fmean, median

import pytest

from rowrelay.operators import sketches
from rowrelay.operators.reconcile import SiteCopies
from rowrelay.queries import monitoring, reconciling
from rowrelay.queries.common_sql import MESSAGES_CTE
from rowrelay.queries.reconciling_sql import RECONCILE_VALUES
from rowrelay.sales import INVOICES
from rowrelay.sources.tables import Inputs
from tests.support.datasets import (
    Dataset,
    assert_same_rows,
    group_rows_by,
    select_fields,
    collect_rows,
    write_tables,
)

HOLDOUT_START = datetime(2025, 3, 24)


@pytest.fixture(scope="module")
def large(data_root) -> Dataset:
    return Dataset(str(data_root / "sf0.1"))


def test_approx_changed_keys_within_error_bounds(results):
    group_columns = ("publisher_id", "period_kind", "period_start", "row_count")
    exact_sql = " UNION ALL ".join(
        f"SELECT publisher_id, '{kind}' AS period_kind, date_trunc('{kind}', commit_ts)::DATE AS"
        " period_start, count(*) AS row_count, count(DISTINCT order_id) AS changed_keys"
        " FROM order_changes GROUP BY ALL"
        for kind in ("day", "week")
    )
    for dataset, actual in results(monitoring.approx_changed_keys):
        estimated, exact = (
            {
                tuple(row[column] for column in group_columns): row["changed_keys"]
                for row in rows
            }
            for rows in (actual, dataset.sql(exact_sql))
        )
        assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_hot_keys_within_error_bounds(results):
    weeks_sql = "SELECT date_trunc('week', commit_ts)::DATE AS week, order_id FROM order_changes"
    for dataset, actual in results(monitoring.approx_hot_keys):
        reported = {(row["week_start"], row["order_id"]): row for row in actual}
        for week, rows in group_rows_by(
            dataset.sql(weeks_sql), lambda row: row["week"]
        ).items():
            for key, count in Counter(row["order_id"] for row in rows).items():
                if row := reported.pop((week, key), None):
                    assert count >= 0.005 * len(rows) and row["week_rows"] == len(rows)
                    assert abs(row["estimated_rows"] - count) <= 0.0025 * len(rows)
                else:
                    assert count < 0.01 * len(rows)
        assert not reported


def test_approx_lag_quantiles_within_error_bounds(results):
    def get_route_key(row):
        return row["publisher_id"], row["contract_name"]

    for dataset, actual in results(monitoring.approx_lag_quantiles):
        messages_by_route = group_rows_by(
            dataset.sql(f"WITH {MESSAGES_CTE} FROM messages ORDER BY lag_ms"),
            get_route_key,
        )
        assert Counter(map(get_route_key, actual)) == dict.fromkeys(
            messages_by_route, 3
        )
        for row in actual:
            lags = [
                message["lag_ms"] for message in messages_by_route[get_route_key(row)]
            ]
            percentile = row["percent_point"]
            min_rank = max(1, math.floor((percentile - 0.5) * len(lags) / 100))
            max_rank = min(
                len(lags), math.ceil((percentile + 0.5) * len(lags) / 100) + 1
            )
            assert lags[min_rank - 1] <= row["lag_ms"] <= lags[max_rank - 1]
            assert row["message_count"] == len(lags)


def test_approx_drift_rate_within_error_bounds(spark, results, large):
    large_result = large, collect_rows(
        reconciling.approx_drift_rate(spark, large.folder)
    )
    for dataset, actual in [*results(reconciling.approx_drift_rate), large_result]:
        verdicts_by_site = group_rows_by(
            dataset.sql(RECONCILE_VALUES), lambda row: row["site"]
        )
        assert sorted(row["site"] for row in actual) == sorted(verdicts_by_site)
        for row in actual:
            verdict_rows, sample_size = (
                verdicts_by_site[row["site"]],
                row["sampled_keys"],
            )
            exact_rate = fmean(
                verdict_row["verdict"] != "match" for verdict_row in verdict_rows
            )
            assert (
                len(verdict_rows) < 1000
                or 0.05 <= sample_size / len(verdict_rows) <= 0.15
            )
            assert row["drift_rate"] == (
                row["wrong_keys"] / sample_size if sample_size else None
            )
            if sample_size:
                tolerance = (
                    4 * math.sqrt(exact_rate * (1 - exact_rate) / sample_size)
                    + 3 / sample_size
                )
                assert abs(row["drift_rate"] - exact_rate) <= (
                    tolerance if exact_rate else 0
                )


def test_approx_missing_keys_within_error_bounds(spark, results, large):
    large_result = large, collect_rows(
        reconciling.approx_missing_keys(spark, large.folder)
    )
    for dataset, actual in [*results(reconciling.approx_missing_keys), large_result]:
        unmatched_rows = dataset.sql(
            f"FROM ({RECONCILE_VALUES}) WHERE verdict IN ('missing', 'extra')"
        )
        reported, expected = (
            Counter((row["site"], row["invoice_id"], row["verdict"]) for row in rows)
            for rows in (actual, unmatched_rows)
        )
        assert reported <= expected
        expected_per_site = Counter(site for site, _, _ in expected)
        for site, false_negatives in Counter(
            site for site, _, _ in expected - reported
        ).items():
            assert false_negatives <= max(3, 0.05 * expected_per_site[site])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_stored_key_summary_fits_in_two_bytes_per_key_plus_one_kib(
    spark, store, data_root, scale
):
    copies = SiteCopies.of(
        INVOICES, Inputs(spark, str(data_root / scale)).site_invoices()
    )
    summaries_df = sketches.key_summaries(
        copies, sketches.compute_summary_sizes(copies)
    )
    store.save("summaries", summaries_df, partition_by=["site"])
    for site, num_keys in copies.rows.groupBy("site").count().collect():
        files = list(
            Path(store.root.removeprefix("file:")).glob(f"**/site={site}/*.parquet")
        )
        assert 0 < sum(file.stat().st_size for file in files) <= 2 * num_keys + 1024


def test_lag_model_predicts_every_holdout_message(results):
    for dataset, actual in results(monitoring.lag_model):
        expected = dataset.sql(
            f"WITH {MESSAGES_CTE} SELECT publisher_id, seq, greatest(0, lag_ms) AS lag_ms"
            f" FROM messages WHERE commit_ts >= '{HOLDOUT_START}'"
        )
        assert_same_rows(
            [select_fields(row, "publisher_id", "seq", "lag_ms") for row in actual],
            expected,
        )
        assert all(0 <= row["predicted_lag_ms"] < math.inf for row in actual)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_lag_model_beats_median_baseline(spark, data_root, scale):
    dataset = Dataset(str(data_root / scale))
    predictions = collect_rows(monitoring.lag_model(spark, dataset.folder))
    training_rows = dataset.sql(
        f"WITH {MESSAGES_CTE} FROM messages WHERE commit_ts < '{HOLDOUT_START}'"
    )
    median_lag_ms = median(max(0, message["lag_ms"]) for message in training_rows)

    def mean_absolute_log_error(predict):
        return fmean(
            abs(math.log1p(predict(row)) - math.log1p(row["lag_ms"]))
            for row in predictions
        )

    assert mean_absolute_log_error(
        lambda row: row["predicted_lag_ms"]
    ) <= 0.75 * mean_absolute_log_error(lambda row: median_lag_ms)


def _compute_volumes(dataset):
    statements = dataset.sql(
        "SELECT DISTINCT publisher_id, date_trunc('hour', commit_ts) AS hour, seq"
        " FROM order_changes WHERE commit_ts >= '2025-03-03'"
    )
    hourly_counts = Counter((row["publisher_id"], row["hour"]) for row in statements)
    return hourly_counts, Counter(
        row["publisher_id"] for row in statements if row["hour"] < HOLDOUT_START
    )


def test_forecast_covers_every_hour(results):
    for dataset, actual in results(monitoring.change_volume_forecast):
        hourly_counts, training_counts = _compute_volumes(dataset)
        hours = [HOLDOUT_START + timedelta(hours=hour) for hour in range(168)]
        assert sorted(tuple(row.values())[:3] for row in actual) == sorted(
            (publisher, hour, hourly_counts[publisher, hour])
            for publisher in training_counts
            for hour in hours
        )
        assert all(0 <= row["predicted_statements"] < math.inf for row in actual)


def test_forecast_beats_mean_baseline(spark, large):
    predictions = collect_rows(monitoring.change_volume_forecast(spark, large.folder))
    _, training_counts = _compute_volumes(large)

    def mean_squared_error(predict):
        return fmean(
            (predict(row) - row["actual_statements"]) ** 2 for row in predictions
        )

    baseline_mse = mean_squared_error(
        lambda row: training_counts[row["publisher_id"]] / (21 * 24)
    )
    assert (
        mean_squared_error(lambda row: row["predicted_statements"])
        <= 0.5 * baseline_mse
    )


def test_holdout_data_does_not_leak_into_predictions(spark, odd, tmp_path):
    delayed_messages = [
        (
            row | {"enqueued_at": datetime(2026, 1, 1)}
            if row["commit_ts"] >= HOLDOUT_START
            else row
        )
        for row in odd.table("queue_messages")
    ]
    training_changes = [
        row for row in odd.table("order_changes") if row["commit_ts"] < HOLDOUT_START
    ]
    modified_dataset = write_tables(
        tmp_path,
        {
            "queue_messages": delayed_messages[::-1],
            "order_changes": training_changes * 2,
        },
    )
    for query, label_column in (
        (monitoring.lag_model, "lag_ms"),
        (monitoring.change_volume_forecast, "actual_statements"),
    ):
        original_rows, modified_rows = (
            collect_rows(query(spark, dataset.folder).drop(label_column))
            for dataset in (odd, modified_dataset)
        )
        assert_same_rows(original_rows, modified_rows)


def test_every_statement_with_rows_is_scored(results):
    for dataset, actual in results(monitoring.unusual_statements):
        expected = dataset.sql("""
            SELECT statement_id FROM dml_statements SEMI JOIN (
              SELECT statement_id, side, 'Sales.Invoices' AS table_name FROM invoice_transitions
              UNION ALL SELECT statement_id, side, 'Sales.Orders' FROM order_transitions
            ) t ON (t.statement_id, t.table_name)
                   = (dml_statements.statement_id, dml_statements.table_name)
               AND side IN ('deleted', 'inserted')
            """)
        assert_same_rows(
            [select_fields(row, "statement_id") for row in actual], expected
        )
        assert all(0 <= row["score"] < math.inf for row in actual)


def _score_synthetic_history(spark, folder, history_size, statement_overrides):
    """Return sorted anomaly scores for a synthetic statement history.

    The baseline is `history_size` single-row comment updates during business hours. Each entry in
    `statement_overrides` adds one more statement, dated the next day by default.
    """
    defaults = {
        "publisher_id": "p",
        "table_name": "Sales.Orders",
        "set_columns": ["Comments"],
    }
    statements = [
        defaults | {"commit_ts": datetime(2025, 3, 3, 9 + n % 8)}
        for n in range(history_size)
    ]
    statements += [
        defaults | {"commit_ts": datetime(2025, 3, 4, 9)} | overrides
        for overrides in statement_overrides
    ]
    statements = [
        row | {"statement_id": n - history_size} for n, row in enumerate(statements)
    ]
    transitions = [
        select_fields(row, "statement_id", side=side, order_id=key)
        for row in statements
        for key in range(row.get("rows", 1))
        for side in ("deleted", "inserted")
    ]
    dataset = write_tables(
        folder, {"dml_statements": statements, "order_transitions": transitions}
    )
    return collect_rows(
        monitoring.unusual_statements(spark, dataset.folder).orderBy("score")
    )


@pytest.mark.parametrize("history", [100, 2000])
def test_flags_only_injected_anomalies(spark, tmp_path, history):
    injected_statements = [{"rows": 500}, {"set_columns": ["CustomerID", None]}]
    injected_statements += [{"commit_ts": datetime(2025, 3, 4, 3)}, {}]
    actual = _score_synthetic_history(spark, tmp_path, history, injected_statements)
    flagged = {
        row["statement_id"]: row["reasons"] for row in actual if row["is_unusual"]
    }
    assert flagged == {0: ["bulk"], 1: ["rare_shape"], 2: ["rare_hour"]}
    assert {row["statement_id"] for row in actual[-3:]} == set(flagged)


def test_flags_burst_of_bulk_statements_without_changing_earlier_scores(
    spark, tmp_path
):
    baseline_scores = _score_synthetic_history(spark, tmp_path / "quiet", 100, [{}])
    next_day_statement = {"rows": 500, "commit_ts": datetime(2025, 3, 5, 9)}
    actual = _score_synthetic_history(
        spark, tmp_path / "burst", 100, [{}, *[{"rows": 500}] * 15, next_day_statement]
    )
    assert [row["reasons"] for row in actual[-16:]] == [["bulk"]] * 16
    assert_same_rows(actual[:-16], baseline_scores)
