"""Streaming reports that are updated incrementally as readings arrive or are corrected.

Each report stores reading versions in a table partitioned by month. A micro-batch appends the versions
it changes and updates the report from the old and new values of those keys. The affected partitions
are scanned, but the scan is filtered to the operators in the batch. Readings for a month with no
stored partition are pure inserts and skip those comparisons.
"""

from abc import abstractmethod
from collections.abc import Sequence, Set
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    max_by,
    min_by,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from kpimart.functions.months import period_to_month_index
from kpimart.operators.groups import broadcast_if_small, aggregate_by_key
from kpimart.operators.market import (
    best_changes,
    compute_entity_changes,
    format_market_report,
    with_market_change,
)
from kpimart.operators.ranking import first_places
from kpimart.operators.readings import (
    ARRIVAL_ORDER,
    current_readings,
    get_latest_readings,
)
from kpimart.preset import TELECOM, Preset
from kpimart.runtime import checkpointed
from kpimart.schema import (
    ENTITY,
    GRAIN,
    MARKET_KEYS,
    PERIOD,
    READING_ID,
    RECEIVED_AT,
    SERIES_KEYS,
    SERVICE,
    VALUE,
    VALUE_TYPE,
    YEAR,
    TableSpec,
    column,
)
from kpimart.storage.folders import list_entry_names
from kpimart.storage.table import Table, partition_keys
from kpimart.streaming.job import BATCH, StreamJob, is_batch_applied, read_before_batch

_CURRENT_READINGS_SPEC = TableSpec(
    "current_readings",
    "The usable readings that were the latest of their month, service and operator when they came",
    (SERVICE, ENTITY, VALUE, READING_ID, RECEIVED_AT, BATCH, PERIOD),
    partition_by=("period",),
)
_LEADERBOARD_SPEC = TableSpec(
    "leaderboard",
    "The best operators of each month and service",
    (PERIOD, SERVICE, column("place", IntegerType(), "From 1"), ENTITY, VALUE),
)
_ALERTS_SPEC = TableSpec(
    "alerts",
    "Sharp falls from one month to the next; the last batch that wrote an alert has its state",
    (
        PERIOD,
        SERVICE,
        ENTITY,
        column("previous_value", VALUE_TYPE, "The value of the month before"),
        VALUE,
        column("drop_points", DecimalType(11, 4), "How far the value fell"),
        column(
            "withdrawn", BooleanType(), "Whether a correction has cleared the alert"
        ),
        BATCH,
        YEAR,
    ),
    partition_by=("year",),
)
_MARKET_MONTHS_SPEC = TableSpec(
    "market_months",
    "What the market report needs to know of each month",
    (
        PERIOD,
        column("facts", LongType(), "Number of values"),
        column("total", DecimalType(20, 4), "Their sum"),
        column(
            "changes",
            LongType(),
            "Readings that have a change from this month or the last; null while a named operator has any change",
        ),
        column(
            "named",
            ArrayType(StructType([SERVICE, ENTITY, VALUE])),
            "Readings of the named operators",
        ),
        BATCH,
    ),
)


def _month_predicate(months: Set[int]) -> Column:
    return period_to_month_index(col("period")).isin(sorted(months))


def _collect_months(df: DataFrame) -> set[int]:
    return set(partition_keys(df, period_to_month_index(col("period"))))


def _expand_months(months: Set[int], offset: int) -> set[int]:
    return {*months, *(month + offset for month in months)}


def _list_month_partitions(table: Table) -> set[int]:
    """Return month indexes from partition directories such as ``period=2019-01-01``, without scanning data."""
    partition_dirs = (
        name
        for name in list_entry_names(table.spark, table.path)
        if name.startswith("period=")
    )
    date_parts = (
        name.removeprefix("period=").rsplit("-", 2) for name in partition_dirs
    )
    return {int(year) * 12 + int(month) - 1 for year, month, _ in date_parts}


@dataclass(frozen=True)
class _BatchChanges:
    """A batch's upserts (``winners``), which fall within ``months``, and the versions ``stored`` before it.

    Each upsert carries its previous value in ``replaced``, or null for a new key. All stored rows fall
    within ``stored_months``. Spark optimizes away any subplan filtered on an empty set of months.
    """

    batch_id: int
    months: Set[int]
    winners: DataFrame
    stored: DataFrame
    stored_months: Set[int]

    def wanted(self, keys: Sequence[str], months: Set[int]) -> DataFrame:
        """Return distinct lookup ``keys`` for the upserts in ``months`` that are in or adjacent to a stored month."""
        lookup_months = (
            months
            & self.months
            & _expand_months(_expand_months(self.stored_months, 1), -1)
        )
        return broadcast_if_small(
            self.winners.filter(_month_predicate(lookup_months))
            .select(*keys)
            .distinct()
        )

    def before(self, lookup_keys: DataFrame, months: Set[int]) -> DataFrame:
        """Return the latest pre-batch readings in ``months`` that match ``lookup_keys``."""
        versions = self.stored.filter(_month_predicate(months & self.stored_months))
        return get_latest_readings(
            versions.join(lookup_keys, lookup_keys.columns, "left_semi")
        )

    def applied_to(self, readings: DataFrame) -> DataFrame:
        """Merge the batch's upserts into readings returned by ``before``."""
        combined = readings.unionByName(self.winners.drop("replaced"))
        needs_dedup = _month_predicate(self.months & self.stored_months)
        return get_latest_readings(combined.filter(needs_dedup)).unionByName(
            combined.filter(~needs_dedup)
        )


class CurrentReadingsJob(StreamJob):
    """Base job that appends each batch's new or superseding readings, then updates the report."""

    def __init__(self, spark: SparkSession, location: str, **settings: int):
        super().__init__(spark, location, **settings)
        self.current = self.table(_CURRENT_READINGS_SPEC)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        incoming = checkpointed(current_readings(batch))
        if not (months := _collect_months(incoming)):
            return
        if self.compacts(batch_id):
            latest = get_latest_readings(
                read_before_batch(self.current, batch_id).filter(
                    _month_predicate(months)
                )
            )
            self.current.rewrite(latest.withColumn("batch", lit(batch_id - 1)))

        stored = read_before_batch(self.current, batch_id).drop("batch")
        changes = _BatchChanges(
            batch_id, months, incoming, stored, _list_month_partitions(self.current)
        )
        new_month_rows = incoming.filter(
            _month_predicate(months - changes.stored_months)
        )
        candidates = incoming.filter(_month_predicate(months & changes.stored_months))
        existing = changes.before(broadcast_if_small(candidates.select(*GRAIN)), months)
        existing = existing.select(
            *GRAIN,
            struct(*ARRIVAL_ORDER).alias("rival"),
            col("value").alias("replaced"),
        )
        joined = candidates.join(existing, list(GRAIN), "left")
        is_latest = col("rival").isNull() | (struct(*ARRIVAL_ORDER) > col("rival"))
        upserts = new_month_rows.unionByName(
            checkpointed(joined.filter(is_latest).drop("rival")),
            allowMissingColumns=True,
        )
        self.current.add(upserts.withColumn("batch", lit(batch_id)))
        self._update(replace(changes, winners=upserts))

    @abstractmethod
    def _update(self, changes: _BatchChanges) -> None:
        """Update the report. Must be idempotent, because a replayed batch delivers the same changes."""


class Leaderboard(CurrentReadingsJob):
    """Top operators per month and service.

    New readings are ranked against the current leaders only. A market is rescanned only when a leader's
    value is corrected downward, since another operator may then take its place.
    """

    def __init__(
        self, spark: SparkSession, location: str, places: int = 10, **settings: int
    ):
        super().__init__(spark, location, **settings)
        self.places, self.leaders = places, self.table(_LEADERBOARD_SPEC)

    def _update(self, changes: _BatchChanges) -> None:
        leaders = self.leaders.read().drop("place")
        upserts = changes.winners.select(*GRAIN, "value")
        corrected = leaders.join(upserts.withColumnRenamed("value", "now"), list(GRAIN))
        stale_markets = broadcast_if_small(
            corrected.filter("now < value").select(*MARKET_KEYS).distinct()
        )
        stored = changes.stored.filter(
            _month_predicate(_collect_months(stale_markets))
        ).join(stale_markets, list(MARKET_KEYS), "left_semi")
        candidates = leaders.join(
            stale_markets, list(MARKET_KEYS), "left_anti"
        ).unionByName(get_latest_readings(stored).drop(*ARRIVAL_ORDER))
        unchanged = candidates.join(upserts, list(GRAIN), "left_anti")
        self.leaders.rewrite(first_places(unchanged.unionByName(upserts), self.places))

    def result(self) -> DataFrame:
        return self.leaders.read()


def _get_latest_alert_states(versions: DataFrame) -> DataFrame:
    state = max_by(
        struct("previous_value", "value", "drop_points", "withdrawn"), "batch"
    ).alias("state")
    return aggregate_by_key(versions, GRAIN, state).select(*GRAIN, "state.*")


class DropAlerts(CurrentReadingsJob):
    """Alerts for month-over-month drops of at least ``points``.

    An alert cleared by a correction stays in the table, marked as withdrawn.
    """

    def __init__(
        self, spark: SparkSession, location: str, points: int = 10, **settings: int
    ):
        super().__init__(spark, location, **settings)
        self.points, self.alerts = points, self.table(_ALERTS_SPEC)

    def _update(self, changes: _BatchChanges) -> None:
        affected_months = _expand_months(changes.months, 1)
        year_predicate = col("year").isin(
            sorted({month // 12 for month in affected_months})
        )
        if self.compacts(changes.batch_id):
            states = _get_latest_alert_states(
                read_before_batch(self.alerts, changes.batch_id).filter(year_predicate)
            )
            self.alerts.rewrite(
                states.withColumns(
                    {"batch": lit(changes.batch_id - 1), "year": F.year("period")}
                )
            )

        series = changes.wanted(SERIES_KEYS, affected_months)
        raised = (
            compute_entity_changes(
                changes.applied_to(
                    changes.before(series, _expand_months(affected_months, -1))
                ),
                SERIES_KEYS,
            )
            .withColumns(
                {
                    "drop_points": col("previous_value") - col("value"),
                    "withdrawn": lit(False),
                }
            )
            .filter(
                (col("previous_period") == add_months("period", -1))
                & (col("drop_points") >= self.points)
            )
            .filter(_month_predicate(affected_months))
        )
        # Withdraw every open alert for these series and months unless it is raised again.
        stored = read_before_batch(self.alerts, changes.batch_id).filter(
            year_predicate & _month_predicate(affected_months)
        )
        open_alerts = _get_latest_alert_states(
            stored.join(series, list(SERIES_KEYS), "left_semi")
        ).filter("NOT withdrawn")
        combined = open_alerts.withColumn("withdrawn", lit(True)).unionByName(
            raised.select(*open_alerts.columns)
        )
        value_pair = struct("previous_value", "value")
        is_unchanged = (
            (count("*") == 2) & (F.min(value_pair) == F.max(value_pair))
        ).alias("unchanged")
        state = min_by(
            struct("previous_value", "value", "drop_points", "withdrawn"), "withdrawn"
        ).alias("state")
        states = (
            aggregate_by_key(combined, GRAIN, state, is_unchanged)
            .filter("NOT unchanged")
            .select(*GRAIN, "state.*")
        )
        self.alerts.add(
            states.withColumns(
                {"batch": lit(changes.batch_id), "year": F.year("period")}
            )
        )

    def states(self) -> DataFrame:
        """Return the latest state of every alert ever raised, including its ``withdrawn`` flag."""
        return _get_latest_alert_states(self.alerts.read())

    def result(self) -> DataFrame:
        """Return the open alerts."""
        return self.states().filter("NOT withdrawn").drop("withdrawn")


class MarketReport(CurrentReadingsJob):
    """The market report, rebuilt after each batch from one row of running totals per month."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        preset: Preset = TELECOM,
        **settings: int,
    ):
        super().__init__(spark, location, **settings)
        self.entities = preset.named_entities
        columns = (
            column("month", StringType(), "As yyyy-MM"),
            column(
                "market_change_pct",
                DoubleType(),
                "Change of the market's mean, in percent",
            ),
            *(
                column(name.lower(), DoubleType(), "Lead over the market, in points")
                for name in self.entities
            ),
        )
        self.months = self.table(_MARKET_MONTHS_SPEC)
        self.report = self.table(
            TableSpec("market_report", "Operators against the market", columns)
        )

    def _update(self, changes: _BatchChanges) -> None:
        if not is_batch_applied(self.months, changes.batch_id):
            self.months.rewrite(
                self._moved_totals(changes).withColumn("batch", lit(changes.batch_id))
            )
        self.report.overwrite(self._build_report())

    def _moved_totals(self, changes: _BatchChanges) -> DataFrame:
        """Return the monthly totals after subtracting replaced values and adding the batch's new values."""
        named_upserts = checkpointed(
            changes.winners.filter(col("entity").isin(*self.entities)).select(
                *GRAIN, "value"
            )
        )
        unchanged = (
            self.months.read()
            .select("period", inline("named"))
            .join(named_upserts, list(GRAIN), "left_anti")
        )
        named_readings = unchanged.unionByName(named_upserts)
        # One change is enough to report a month, so skip comparing other operators where a named operator has one.
        confirmed_months = _collect_months(
            compute_entity_changes(named_readings).dropna(subset="change")
        )

        is_new = col("replaced").isNull()
        value_delta = col("value") - coalesce("replaced", lit(0))
        partials = self.months.read().select("period", "facts", "total")
        partials = partials.union(
            changes.winners.select("period", is_new.cast("int"), value_delta)
        )
        partials = partials.unionByName(
            self._change_counts(changes, confirmed_months), allowMissingColumns=True
        )
        totals = partials.groupBy("period").agg(
            *(F.sum(name).alias(name) for name in partials.columns[1:])
        )
        named_agg = collect_list(struct(*SERIES_KEYS, "value")).alias("named")
        return totals.join(
            named_readings.groupBy("period").agg(named_agg), "period", "left"
        )

    def _change_counts(
        self, changes: _BatchChanges, confirmed_months: Set[int]
    ) -> DataFrame:
        """Return partial counts that sum to the ``changes`` column for each month outside ``confirmed_months``.

        Counts are updated incrementally: the old contributions of the batch's operators are subtracted and the
        new ones added. A month that was confirmed until this batch has no stored count and is fully recounted.
        """
        counts = (
            self.months.read()
            .filter(~_month_predicate(confirmed_months))
            .select("period", "changes")
        )
        recount_months = _collect_months(counts.filter("changes IS NULL"))
        incremental_months = (
            (
                _expand_months(changes.months, 1)
                & (changes.months | changes.stored_months)
            )
            - confirmed_months
            - recount_months
        )
        lookup_months = _expand_months(incremental_months, -1)
        before = checkpointed(
            changes.before(changes.wanted(["entity"], lookup_months), lookup_months)
        )
        after = changes.applied_to(before)
        current = get_latest_readings(self.current.read())
        is_recent = col("change").isNotNull() & (
            col("previous_period") >= add_months("period", -1)
        )
        for readings, months, sign in (
            (before, incremental_months, -1),
            (after, incremental_months, 1),
            (current, recount_months, 1),
        ):
            entity_changes = compute_entity_changes(
                readings.filter(_month_predicate(_expand_months(months, -1)))
            ).filter(_month_predicate(months))
            counts = counts.union(
                entity_changes.select("period", sign * is_recent.cast("int"))
            )
        return counts

    def _build_report(self) -> DataFrame:
        monthly_totals = self.months.read()
        market = with_market_change(monthly_totals.drop("named")).dropna(
            subset="market_change"
        )
        named_readings = monthly_totals.select("period", inline("named"))
        best_by_period = (
            compute_entity_changes(named_readings)
            .groupBy("period")
            .agg(best_changes(self.entities))
        )
        # A month's only change may be relative to a much older reading. History is scanned only in that rare case.
        unconfirmed_months = _collect_months(market.filter("changes = 0"))
        has_change = (
            col("changes").isNull()
            | (col("changes") > 0)
            | _month_predicate(self._months_with_a_change(unconfirmed_months))
        )
        return format_market_report(
            market.filter(has_change).join(best_by_period, "period", "left"),
            self.entities,
        )

    def _months_with_a_change(self, months: Set[int]) -> set[int]:
        if not months:
            return set()
        histories = self.current.read().join(
            self.current.read().filter(_month_predicate(months)), "entity", "left_semi"
        )
        return _collect_months(
            compute_entity_changes(get_latest_readings(histories))
            .filter(_month_predicate(months))
            .dropna(subset="change")
        )

    def result(self) -> DataFrame:
        return self.report.read().orderBy("month")
