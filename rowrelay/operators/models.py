"""Aggregation-based traffic models for lag prediction, volume forecasting and anomaly scoring.

All models are fitted from integer counts, so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowrelay.functions.sql import all_matching_labels
from rowrelay.functions.times import COMMIT_DATE, LAG_MS, hour_start, is_weekend
from rowrelay.operators.frames import aggregate, add_columns
from rowrelay.operators.joins import lookup_join
from rowrelay.sources.scratch import checkpoint, checkpoint_with_count

# Log-transformed lags are quantized in steps of 1/50. This bounds the aggregation state of an
# exact median to a few thousand values, regardless of the message count.
_BINS_PER_LOG_UNIT = 50

_LAG_FEATURES = {
    "_size": "CAST(2 * log2(1 + coalesce(payload_bytes, 0)) AS INT)",
    "_weekend": is_weekend("commit_ts"),
    "_hour": "hour(commit_ts)",
    "_daypart": "hour(commit_ts) DIV 3",
}
_LAG_FACTORS = (
    ("publisher_id",),
    ("_size",),
    ("_weekend", "_hour"),
    ("publisher_id", "_weekend", "_daypart"),
)
# Prior strength: an effect estimated from this many messages is shrunk by half.
_LAG_PRIOR_MESSAGES = 3

# At this expected count, a publisher's own data for an hour slot and the shared profile have
# equal weight.
_VOLUME_PRIOR_STATEMENTS = 100

_RARE_FREQUENCY_THRESHOLD = 0.002
_NOVELTY_PROBABILITY = 0.1
_BULK_FACTOR = 20
_STATEMENT_SIGNATURE_EXPR = (
    "array_join(sort_array(array_distinct(coalesce(set_columns, array()))), ',')"
)


@dataclass(frozen=True)
class _Effect:
    factor: Sequence[str]
    rows: DataFrame
    count: int

    def added_to(self, rows: DataFrame) -> DataFrame:
        joined = lookup_join(
            rows, self.rows, self.factor, "left", lookup_rows=self.count
        )
        summed = add_columns(joined, _sum="_fitted + coalesce(_effect, 0)")
        return summed.drop("_fitted", "_effect").withColumnRenamed("_sum", "_fitted")


@dataclass(frozen=True)
class LagModel:
    """Additive model of log-transformed lag with publisher, payload size and time-of-week effects.

    Each effect is the median of the residuals from the previous effects (Tukey's median polish),
    which makes the fit robust to outages that delay a few messages by hours.
    """

    baseline: int
    effects: Sequence[_Effect]

    @classmethod
    def fit(cls, messages: DataFrame) -> LagModel:
        """Fit on delivered messages, which must have ``payload_bytes`` in place of the payload."""
        log_lag = (
            f"CAST(round({_BINS_PER_LOG_UNIT} * log1p(greatest(0, {LAG_MS}))) AS INT)"
        )
        observations = add_columns(messages, _log_lag=log_lag, **_LAG_FEATURES)
        histogram = checkpoint(
            aggregate(
                observations,
                ["publisher_id", *_LAG_FEATURES, "_log_lag"],
                _weight="count(*)",
            )
        )
        baseline = int(
            histogram.selectExpr("percentile(_log_lag, 0.5, _weight)").first()[0] or 0
        )
        shrinkage_factor = f"sum(_weight) / (sum(_weight) + {_LAG_PRIOR_MESSAGES})"
        effect_expr = f"CAST(round(percentile(_log_lag - _fitted, 0.5, _weight) * {shrinkage_factor}) AS INT)"
        histogram = add_columns(histogram, _fitted=str(baseline))
        effects = []
        for factor in _LAG_FACTORS:
            medians, count = checkpoint_with_count(
                aggregate(histogram, factor, _effect=effect_expr)
            )
            effects.append(_Effect(factor, medians, count))
            histogram = effects[-1].added_to(histogram)
        return cls(baseline, effects)

    def predict(self, messages: DataFrame) -> DataFrame:
        """Add ``predicted_lag_ms`` without using any arrival information."""
        rows = add_columns(messages, _fitted=str(self.baseline), **_LAG_FEATURES)
        for effect in self.effects:
            rows = effect.added_to(rows)
        predictions = add_columns(
            rows, predicted_lag_ms=f"expm1(greatest(0, _fitted) / {_BINS_PER_LOG_UNIT})"
        )
        return predictions.drop("_fitted", *_LAG_FEATURES)


def forecast_volume(
    changes: DataFrame, start: datetime, history_hours: int, horizon_hours: int
) -> DataFrame:
    """Forecast each publisher's hourly statement count.

    Trains on the ``history_hours`` from ``start`` and predicts the following ``horizon_hours``.
    Each publisher's total is distributed using the hourly weekday/weekend profile shared by all
    publishers, then blended with its own profile, whose weight grows with its sample size.
    """
    hour_offset = (
        f"({hour_start('commit_ts')} - TIMESTAMP_NTZ'{start}') DIV INTERVAL 1 HOUR"
    )
    last_hour = history_hours + horizon_hours - 1
    in_range = add_columns(changes, _hour=hour_offset).where(
        f"_hour BETWEEN 0 AND {last_hour}"
    )
    volumes = checkpoint(
        aggregate(in_range, ["publisher_id", "_hour"], _seen="count(DISTINCT seq)")
    )
    is_history = f"_hour < {history_hours}"
    publisher_totals = aggregate(
        volumes.where(is_history), ["publisher_id"], _total="sum(_seen)"
    )
    grid = add_columns(publisher_totals, _hour=f"explode(sequence(0L, {last_hour}))")
    grid = add_columns(
        grid.join(volumes, ["publisher_id", "_hour"], "left"),
        hour_start=f"TIMESTAMP_NTZ'{start}' + INTERVAL 1 HOUR * _hour",
        actual_statements="coalesce(_seen, 0)",
    )
    grid = add_columns(
        grid, _slot=f"hour(hour_start) + IF({is_weekend('hour_start')}, 24, 0)"
    )

    def sum_history(value: str, partition_by: str) -> str:
        return f"sum(IF({is_history}, {value}, 0)) OVER (PARTITION BY {partition_by})"

    global_share = f"try_divide({sum_history('actual_statements', '_slot')}, {sum_history('_total', '_slot')})"
    grid = add_columns(
        grid,
        _expected=f"_total * coalesce({global_share}, 1D / {history_hours})",
        _own=sum_history("actual_statements", "_slot, publisher_id"),
        _hours=sum_history("1", "_slot, publisher_id"),
    )
    prior = _VOLUME_PRIOR_STATEMENTS
    return grid.where(f"NOT {is_history}").selectExpr(
        "publisher_id",
        "hour_start",
        "actual_statements",
        f"_expected * (_own + {prior}) / (_expected * _hours + {prior}) AS predicted_statements",
    )


def score_statements(statements: DataFrame, history_days: int = 28) -> DataFrame:
    """Score classified statements for anomalies against the history of their publisher and table.

    The baseline only uses earlier days, so a burst cannot inflate its own baseline and scores stay
    stable as new data arrives. With no history, the baseline is one row per statement.

    Adds ``usual_rows`` (the upper quartile), ``shape_share`` (the fraction of statements with the
    same operation and assigned columns), ``hour_share`` (the fraction in the same hour of day),
    ``score`` (surprisal in bits) and ``reasons`` (empty for a normal statement).
    """
    group_keys = ["publisher_id", "table_name", "_day"]
    rows = add_columns(
        statements,
        row_count="greatest(deleted_rows, inserted_rows)",
        _shape=f"concat(op, ':', {_STATEMENT_SIGNATURE_EXPR})",
        _hour="hour(commit_ts)",
        _day=COMMIT_DATE,
    )
    rows = add_columns(rows, _size="ceil(4 * log2(row_count))")

    def compute_trailing_counts(feature: str) -> DataFrame:
        daily_counts = aggregate(rows, [*group_keys, feature], _count="count(*)")
        following_days = expr(f"explode(sequence(_day + 1, _day + {history_days}))")
        exploded = daily_counts.withColumn("_day", following_days)
        return aggregate(exploded, [*group_keys, feature], _count="sum(_count)")

    usual_rows = "CAST(round(pow(2, percentile(_size, 0.75, _count) / 4)) AS BIGINT)"
    baselines = aggregate(
        compute_trailing_counts("_size"),
        group_keys,
        _all="sum(_count)",
        usual_rows=usual_rows,
    )
    scored = rows
    reasons = {"bulk": f"_excess >= {_BULK_FACTOR}"}
    for name in ("shape", "hour"):
        counts = compute_trailing_counts(f"_{name}").withColumnRenamed(
            "_count", f"_same_{name}"
        )
        baselines = baselines.join(
            aggregate(counts, group_keys, **{f"_{name}s": "count(*)"}), group_keys
        )
        scored = lookup_join(scored, counts, [*group_keys, f"_{name}"], "left")
        # Flag an unseen value only if new values have been rare (Witten-Bell estimate).
        is_novel = f"_same_{name} IS NULL AND _{name}s / (_all + _{name}s) < {_NOVELTY_PROBABILITY}"
        reasons[f"rare_{name}"] = (
            f"{name}_share < {_RARE_FREQUENCY_THRESHOLD} OR ({is_novel})"
        )

    # Include the statement itself in the counts so a short history does not make values look rare.
    scored = add_columns(
        lookup_join(scored, baselines, group_keys, "left"),
        shape_share="(coalesce(_same_shape, 0) + 1) / (coalesce(_all, 0) + 1)",
        hour_share="(coalesce(_same_hour, 0) + 1) / (coalesce(_all, 0) + 1)",
        _excess="greatest(1D, row_count / coalesce(usual_rows, 1))",
    )
    return scored.selectExpr(
        "statement_id",
        "publisher_id",
        "table_name",
        "commit_ts",
        "op",
        "row_count",
        "usual_rows",
        "shape_share",
        "hour_share",
        "2 * log2(_excess) - log2(shape_share) - log2(hour_share) AS score",
        f"{all_matching_labels(reasons)} AS reasons",
    )
