"""Capture shuffle metrics from a job's checkpoints and table writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pytest
from pyspark.sql import SparkSession

from kpimart.storage.table import Table

# Disable automatic broadcast joins to mimic large inputs, and AQE so that executed shuffles stay in the plan.
_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


class Shuffle(NamedTuple):
    rows: int
    columns: set[str]


def _iter_exchanges(node) -> Iterator:
    if node.nodeName() == "Exchange":
        yield node
    if node.nodeName() == "InMemoryTableScan":
        yield from _iter_exchanges(node.relation().cachedPlan())
    for i in range(node.children().size()):
        yield from _iter_exchanges(node.children().apply(i))


@contextmanager
def recorded_shuffles(spark: SparkSession) -> Iterator[list[Shuffle]]:
    """Yield a list that is populated with the enclosed job's shuffles when the context exits."""
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = Table._write
    plans, shuffles = [], []

    def checkpoint_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan())
        return original_checkpoint(df)

    def write_spy(table, df, *args, **kwargs):
        # A write executes a separate plan whose metrics are inaccessible, so collect to populate this plan's metrics.
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan())
        original_write(table, df, *args, **kwargs)

    original_conf = {key: spark.conf.get(key) for key in _SETTINGS}
    try:
        for key, value in _SETTINGS.items():
            spark.conf.set(key, value)
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(df_class, "checkpoint", checkpoint_spy)
            patch.setattr(Table, "_write", write_spy)
            yield shuffles
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
    for exchange in {
        node.id(): node for plan in plans for node in _iter_exchanges(plan)
    }.values():
        shuffles.append(
            Shuffle(
                exchange.metrics().apply("shuffleRecordsWritten").value(),
                set(exchange.schema().fieldNames()),
            )
        )
