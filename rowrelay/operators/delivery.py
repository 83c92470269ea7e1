"""Message delivery metrics: gaps, lag, out-of-order arrivals, throughput and inactivity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowrelay.functions.times import COMMIT_DATE, LAG_MS, hour_start
from rowrelay.operators import inbound
from rowrelay.operators.frames import aggregate, add_columns
from rowrelay.operators.ordered import (
    SlicedWindow,
    group_total,
    previous_non_null,
    running_min,
    running_sum,
)
from rowrelay.sources.scratch import checkpoint_with_count
from rowrelay.spec import TableSpec

THROUGHPUT_KEY = ["publisher_id", "message_type", "hour_start"]


def find_conversation_gaps(queue: DataFrame) -> DataFrame:
    """Find the ranges of message numbers missing between 0 and each conversation's maximum."""
    message_numbers = aggregate(
        queue.where("message_number >= 0"),
        ["conversation_id", "message_number"],
        next_queue_id="min(queue_id)",
        publisher_id="min_by(publisher_id, queue_id)",
    )
    window = SlicedWindow.sampled(queue, ["conversation_id"], "message_number")
    message_numbers = window.scan(
        message_numbers, _previous=previous_non_null("message_number")
    )
    gaps = add_columns(
        message_numbers,
        first_missing="coalesce(_previous + 1, 0)",
        last_missing="message_number - 1",
    )
    return gaps.where("first_missing <= last_missing").selectExpr(
        "conversation_id",
        "first_missing",
        "last_missing",
        "last_missing - first_missing + 1 AS missing_count",
        "next_queue_id",
        "publisher_id",
    )


def compute_daily_health(queue: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Compute delivery health metrics per publisher and commit date.

    Reports counts of rejected, redelivered and out-of-order messages, and exact lag percentiles.
    """
    daily_key = ["publisher_id", "commit_date"]
    messages = inbound.deduplicate_deliveries(queue, redeliveries="count(*) - 1")
    validated = inbound.validate_messages(
        inbound.parse_messages(messages, specs), inbound.extract_layouts(queue), specs
    )
    metrics, row_count = checkpoint_with_count(
        validated.selectExpr(
            "publisher_id",
            f"{COMMIT_DATE} AS commit_date",
            "queue_id",
            "~seq AS reversed_seq",
            f"{LAG_MS} AS lag_ms",
            "redeliveries",
            "reason IS NOT NULL AS is_rejected",
        )
    )
    seq_desc_window = SlicedWindow.sampled(
        metrics, ["publisher_id"], "reversed_seq", row_count
    )
    daily_counts = aggregate(
        seq_desc_window.scan(metrics, first_arrival=running_min("queue_id")),
        daily_key,
        message_count="count(*)",
        rejected="count_if(is_rejected)",
        redeliveries="sum(redeliveries)",
        overtaken="count_if(first_arrival < queue_id)",
    )
    lag_distribution = SlicedWindow.sampled(
        metrics, daily_key, "lag_ms", row_count
    ).scan(
        aggregate(metrics, [*daily_key, "lag_ms"], messages="count(*)"),
        position=running_sum("messages"),
        total=group_total("messages"),
    )
    lag_percentiles = aggregate(
        lag_distribution,
        daily_key,
        lag_p50_ms="min(IF(2 * position >= total, lag_ms, NULL))",
        lag_p99_ms="min(IF(100 * position >= 99 * total, lag_ms, NULL))",
        lag_max_ms="max(lag_ms)",
    )
    return daily_counts.join(lag_percentiles, daily_key)


def in_flight(messages: DataFrame) -> DataFrame:
    """Count the messages committed but not yet enqueued at each hour boundary, per publisher."""
    minus_one_microsecond = "({} - INTERVAL 1 MICROSECOND)".format
    intervals = add_columns(
        messages,
        first_hour=f"{hour_start(minus_one_microsecond('commit_ts'))} + INTERVAL 1 HOUR",
        last_hour=hour_start(minus_one_microsecond("enqueued_at")),
    )
    intervals = aggregate(
        intervals.where("first_hour <= last_hour"),
        ["publisher_id", "first_hour", "last_hour"],
        messages="count(*)",
        commit_ts="min(commit_ts)",
    )
    hour_offsets = "sequence(0, (last_hour - first_hour) DIV INTERVAL 1 HOUR)"
    hourly_rows = add_columns(intervals, _hours=f"explode({hour_offsets})")
    return aggregate(
        add_columns(hourly_rows, at_time="first_hour + INTERVAL 1 HOUR * _hours"),
        ["publisher_id", "at_time"],
        in_flight="sum(messages)",
        oldest_commit_ts="min(commit_ts)",
    )


def to_throughput_metrics(messages: DataFrame) -> DataFrame:
    """Convert each message to the metrics consumed by ``aggregate_throughput``."""
    return messages.selectExpr(
        *inbound.message_key_columns(messages),
        "message_type",
        f"{hour_start('commit_ts')} AS hour_start",
        "1L AS message_count",
        "CAST(coalesce(octet_length(payload), 0) AS BIGINT) AS payload_bytes",
        f"{LAG_MS} AS max_lag_ms",
        "queue_id",
    )


def aggregate_throughput(metrics: DataFrame) -> DataFrame:
    """Aggregate message count, payload bytes and maximum lag per publisher, type and hour.

    The output can be re-aggregated with this function.
    """
    return aggregate(
        metrics,
        THROUGHPUT_KEY,
        message_count="sum(message_count)",
        payload_bytes="sum(payload_bytes)",
        max_lag_ms="max(max_lag_ms)",
    )


def aggregate_hourly_activity(arrivals: DataFrame) -> DataFrame:
    """Return the earliest ``first_seen`` and latest ``last_seen`` per publisher and clock hour."""
    return aggregate(
        arrivals.selectExpr("*", f"{hour_start('first_seen')} AS _hour"),
        ["publisher_id", "_hour"],
        first_seen="min(first_seen)",
        last_seen="max(last_seen)",
    ).drop("_hour")


def silences(activity: DataFrame) -> DataFrame:
    """Find periods of more than an hour with no arrivals. Ongoing periods have a null end.

    Such a period cannot fit inside a clock hour, so pre-aggregating with
    ``aggregate_hourly_activity`` loses none of them. It also limits the window to 8,784 rows per
    publisher per year, regardless of queue volume.
    """
    next_seen = "lead(first_seen) OVER (PARTITION BY publisher_id ORDER BY first_seen)"
    return (
        activity.selectExpr(
            "publisher_id", "last_seen AS silent_from", f"{next_seen} silent_until"
        )
        .withColumn("_now", activity.agg(F.max("last_seen")).scalar())
        .where("coalesce(silent_until, _now) - silent_from > INTERVAL 1 HOUR")
        .drop("_now")
    )
