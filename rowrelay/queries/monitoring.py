"""Reports, approximate metrics and models for monitoring replication."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowrelay.functions.times import LAG_MS
from rowrelay.operators import capture, delivery, inbound, models, sketches
from rowrelay.operators.frames import add_columns, union_all
from rowrelay.queries.common import order_changes
from rowrelay.sales import PUBLISHED_SPECS
from rowrelay.sources.scratch import checkpoint
from rowrelay.sources.tables import Inputs


def conversation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing message numbers per conversation so they can be requested again."""
    return delivery.find_conversation_gaps(Inputs(spark, data_dir).queue())


def delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rejections, redeliveries, out-of-order deliveries and lag per publisher."""
    return delivery.compute_daily_health(
        Inputs(spark, data_dir).queue(), PUBLISHED_SPECS
    )


def messages_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the committed messages that a failover would have lost at each hour boundary."""
    return delivery.in_flight(_load_distinct_messages(spark, data_dir))


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct orders each publisher changes per day and week."""
    return sketches.changed_keys(order_changes(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with at least 1% of a week's changes, which would overload one partition."""
    return sketches.find_hot_keys(order_changes(spark, data_dir), share=0.01)


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 lag per publisher and contract."""
    return sketches.compute_lag_quantiles(
        _load_distinct_messages(spark, data_dir), (50, 90, 99)
    )


def lag_model(
    spark: SparkSession, data_dir: str, train_until: datetime = datetime(2025, 3, 24)
) -> DataFrame:
    """Fit a lag model on earlier messages and return actual and predicted lag for later ones."""
    messages = _load_distinct_messages(spark, data_dir)
    train_filter = f"commit_ts < TIMESTAMP_NTZ'{train_until}'"
    model = models.LagModel.fit(messages.where(train_filter))
    return model.predict(messages.where(f"NOT {train_filter}")).selectExpr(
        "publisher_id", "seq", f"greatest(0, {LAG_MS}) AS lag_ms", "predicted_lag_ms"
    )


def change_volume_forecast(
    spark: SparkSession, data_dir: str, start: datetime = datetime(2025, 3, 3)
) -> DataFrame:
    """Train on three weeks and forecast each publisher's hourly statement count for the fourth."""
    changes = Inputs(spark, data_dir).order_changes()
    return models.forecast_volume(
        changes, start, history_hours=21 * 24, horizon_hours=7 * 24
    )


def unusual_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each statement against its publisher's previous days and flag anomalies."""
    inputs = Inputs(spark, data_dir)
    classified = checkpoint(
        union_all(
            capture.classify_statements(inputs.statements(), inputs.transitions(s), s)
            for s in PUBLISHED_SPECS
        )
    )
    return add_columns(
        models.score_statements(classified), is_unusual="size(reasons) > 0"
    )


def _load_distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated messages, replacing each payload with its size in bytes."""
    messages = add_columns(
        Inputs(spark, data_dir).queue(), payload_bytes="octet_length(payload)"
    )
    return inbound.deduplicate_deliveries(messages.drop("payload"))
