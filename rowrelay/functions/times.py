"""Date and time expressions on ``timestamp_ntz`` values, independent of the session time zone."""

LAG_MS = "CAST(floor(CAST(enqueued_at - commit_ts AS DECIMAL(18, 6)) * 1000) AS BIGINT)"
COMMIT_DATE = "CAST(commit_ts AS DATE)"


def hour_start(ts: str) -> str:
    return f"make_timestamp_ntz(year({ts}), month({ts}), day({ts}), hour({ts}), 0, 0)"


def week_start(ts: str) -> str:
    """Truncate a timestamp to the date of that week's Monday."""
    return f"trunc(CAST({ts} AS DATE), 'week')"


def is_weekend(ts: str) -> str:
    return f"(weekday(CAST({ts} AS DATE)) >= 5)"


def format_timestamp_micros(ts: str) -> str:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    text = f"CAST({ts} AS STRING)"
    return f"concat(split_part({text}, '.', 1), '.', rpad(split_part({text}, '.', 2), 6, '0'))"
