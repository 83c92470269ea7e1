"""Tests that long schema and message histories stay on the executors."""

from __future__ import annotations

import pytest
from rowrelay.plans.subscriber import Subscriber
from rowrelay.sources.scratch import checkpoint
from tests.support.datasets import create_dataframe, collect_rows
from tests.test_scaling import get_query_plan
from tests.test_schema_changes import (
    PETS_SPEC,
    apply_and_read,
    make_change_message,
    schema,
)


@pytest.fixture
def plans(spark, monkeypatch, capsys):
    """Record the query plan of every DataFrame checkpointed during the test."""
    dataframe_cls = type(spark.range(0))
    recorded_plans = []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_and_record_plan(df):
        checkpointed_df = original_checkpoint(df)
        recorded_plans.append(get_query_plan(df, capsys))
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_and_record_plan)
    return recorded_plans


def test_late_arriving_schema_does_not_broadcast_inbox_keys(spark, store, plans):
    subscriber = Subscriber(store, [PETS_SPEC])
    subscriber.install(
        {
            "pets": create_dataframe(
                spark, [{"id": 1, "name": "Rex", "age": 3}], PETS_SPEC.schema
            )
        }
    )
    apply_and_read(
        subscriber,
        store,
        schema(0, ID=1, Name=2, Age=3),
        make_change_message(9, "U", [2], id=1, age=4),
    )
    apply_and_read(subscriber, store, schema(5, ID=1, Age=2, Name=3))
    assert collect_rows(store.read("pets")) == [{"id": 1, "name": "Rex", "age": 4}]
    join_lines = [
        line for line in "".join(plans).splitlines() if "Join [handler" in line
    ]
    assert join_lines and all("LeftSemi" in line for line in join_lines)
