"""Incremental mart updates. Surrogate keys are stable, and only affected service/year partitions are rewritten."""

import json
from collections import Counter
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, greatest, lit, make_date, struct, when

from kpimart.operators.fitting import unfit
from kpimart.operators.groups import broadcast_if_small
from kpimart.operators.numbering import number_rows
from kpimart.operators.readings import ARRIVAL_ORDER, current_readings
from kpimart.operators.star import (
    select_dimension_table,
    extract_distinct_members,
    lookup_dimension_ids,
    assign_surrogate_keys,
    union_dimension_members,
)
from kpimart.runtime import checkpointed, run_concurrently
from kpimart.schema import GRAIN, GRAIN_IDS
from kpimart.storage.mart import Mart
from kpimart.storage.table import partition_keys

# Update condition: takes the stored fact as a struct and returns whether the incoming row should replace it.
Rule = Callable[[Column], Column]


def value_differs(stored: Column) -> Column:
    return ~col("value").eqNullSafe(stored["value"])


def arrived_later(stored: Column) -> Column:
    return struct(*ARRIVAL_ORDER) > struct(
        *(stored[name].alias(name) for name in ARRIVAL_ORDER)
    )


def _get_max_ids(rows: DataFrame, names: Iterable[str]) -> Counter[str]:
    """Return the maximum ``<name>_id`` for each name, as a Counter so that ``|`` merges results by maximum."""
    max_ids = rows.agg(
        *(greatest(F.max(f"{name}_id"), lit(0)).alias(name) for name in names)
    )
    return Counter(max_ids.first().asDict())


class _MartUpdate:
    """Stages incoming records as fact rows and assigns surrogate keys to new dimension members."""

    def __init__(self, mart: Mart, source_df: DataFrame):
        self.mart = mart
        self.star = mart.read_for_update()
        existing_members = union_dimension_members(self.star.dimensions)
        source_df, self._used_by_facts, max_member_ids = run_concurrently(
            mart.spark,
            [
                partial(checkpointed, source_df),
                self._ids_used_by_facts,
                existing_members.groupBy("dimension").agg(F.max("member_id")).collect,
            ],
        )
        # Reserve orphaned foreign keys too, so that existing facts never join to an unrelated new member.
        max_ids = self._used_by_facts | Counter(dict(max_member_ids))

        unmatched_members = extract_distinct_members(source_df).join(
            existing_members, ["dimension", "member"], "left_anti"
        )
        keyed_members = assign_surrogate_keys(
            unmatched_members, {name: max_ids[name] for name in GRAIN}
        )
        self._new_members = {
            name: select_dimension_table(keyed_members, name) for name in GRAIN
        }

        dimensions = self.star.plus(**self._new_members).dimensions
        source_df = source_df.withColumn("year", F.year("period"))
        self.incoming = lookup_dimension_ids(source_df, dimensions).drop(*GRAIN)
        service_years = source_df.select("service", "year").distinct()
        self.slices = _collect_slice_keys(
            lookup_dimension_ids(service_years, {"service": dimensions["service"]})
        )

    def stored_in(self, slice_keys: list[str]) -> DataFrame:
        """Return the stored facts in the given service/year partitions. Other partitions are pruned."""
        return self.star.fact.filter(_slice_key().isin(slice_keys))

    def with_new_ids(self, rows: DataFrame) -> DataFrame:
        """Assign surrogate keys to rows with a null ``fact_id``."""
        is_new = col("fact_id").isNull()
        new_facts = number_rows(
            rows.filter(is_new), GRAIN_IDS, "fact_id", self._used_by_facts["fact"]
        )
        return rows.filter(~is_new).unionByName(new_facts)

    def save(
        self, changed: DataFrame, kept: DataFrame | None = None, compact: bool = False
    ) -> None:
        """Append the new dimension members, then write the affected fact partitions.

        A versioned mart does not rewrite the unchanged rows in ``kept`` unless ``compact`` is set.
        """

        def append_new_members(name: str) -> None:
            if not self._new_members[name].isEmpty():
                self.mart.tables[name].append(self._new_members[name])

        append_actions = (partial(append_new_members, name) for name in GRAIN)
        changed_max_ids, *_ = run_concurrently(
            self.mart.spark,
            [partial(_get_max_ids, changed, self.star.tables), *append_actions],
        )
        fact_table = self.mart.tables["fact"]
        if kept is None:
            fact_table.rewrite(changed)
        elif self.mart.layout.versioned_by and not compact:
            fact_table.append(changed)
        else:
            fact_table.rewrite(kept.unionByName(changed))
        fact_table.memo = json.dumps(self._used_by_facts | changed_max_ids)

    def _ids_used_by_facts(self) -> Counter[str]:
        cached_max_ids = self.mart.tables["fact"].memo
        return (
            Counter(json.loads(cached_max_ids))
            if cached_max_ids
            else _get_max_ids(self.star.fact, self.star.tables)
        )


def _slice_key() -> Column:
    return concat_ws("/", "service_id", "year")


def _collect_slice_keys(rows: DataFrame) -> list[str]:
    return partition_keys(rows, _slice_key())


def upsert_figures(
    mart: Mart,
    source_df: DataFrame,
    update_condition: Rule = value_differs,
    compact: bool = False,
) -> DataFrame:
    """Upsert ``source_df`` (one row per key) into a mart and return each changed fact's ``fact_id`` and ``action``.

    Unmatched keys are ``inserted``. Matched facts are ``updated`` where ``update_condition`` holds. A versioned
    mart only appends the changes; ``compact`` also removes superseded versions from the affected partitions.
    """
    update = _MartUpdate(mart, source_df)
    stored = update.stored_in(update.slices)
    if mart.layout.versioned_by:
        stored = stored.join(
            broadcast_if_small(update.incoming.select(*GRAIN_IDS)),
            list(GRAIN_IDS),
            "left_semi",
        )
    stored = stored.select(*GRAIN_IDS, struct("*").alias("stored"))
    action = when(col("stored").isNull(), "inserted").when(
        update_condition(col("stored")), "updated"
    )
    changes = checkpointed(
        update.incoming.join(stored, list(GRAIN_IDS), "left")
        .withColumns({"fact_id": col("stored.fact_id"), "action": action})
        .select(*mart.layout.fact.columns, "action")
        .dropna(subset="action")
    )
    if changed_slices := _collect_slice_keys(changes):
        kept = update.stored_in(changed_slices).join(
            changes, list(GRAIN_IDS), "left_anti"
        )
        changes = update.with_new_ids(changes)
        update.save(changes.drop("action"), kept, compact)
    return changes.select("fact_id", "action")


def upsert_readings(
    mart: Mart,
    readings: DataFrame,
    delivery: str = "latest",
    update_condition: Rule = value_differs,
    compact: bool = False,
) -> DataFrame:
    """Upsert the current readings with ``upsert_figures`` and quarantine invalid readings."""
    _, changes = run_concurrently(
        mart.spark,
        [
            partial(mart.quarantine, "readings", delivery, unfit(readings).distinct()),
            partial(
                upsert_figures,
                mart,
                current_readings(readings),
                update_condition,
                compact,
            ),
        ],
    )
    return changes


def slice_predicate(service: str, year: int) -> Column:
    """Build a predicate for one service and year that can be pushed down to the Parquet scan."""
    start_date, end_date = (
        make_date(lit(year), lit(month), lit(day)) for month, day in ((1, 1), (12, 31))
    )
    return (col("service") == service) & col("period").between(start_date, end_date)


def replace_year(mart: Mart, readings: DataFrame, service: str, year: int) -> bool:
    """Overwrite one service/year partition with its current readings and return whether there were any.

    The partition is left unchanged if there are no readings. Reloaded facts keep their surrogate keys.
    """
    update = _MartUpdate(
        mart, current_readings(readings.filter(slice_predicate(service, year)))
    )
    if update.slices:
        existing_ids = update.stored_in(update.slices).select(*GRAIN_IDS, "fact_id")
        update.save(
            update.with_new_ids(
                checkpointed(
                    update.incoming.join(existing_ids, list(GRAIN_IDS), "left")
                )
            )
        )
    return bool(update.slices)
