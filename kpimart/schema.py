"""Star schema definitions: keys, column limits and tables."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Key columns for a fact, an operator's time series within a service, and a service's monthly market.
GRAIN = ("period", "service", "entity")
GRAIN_IDS = ("period_id", "service_id", "entity_id")
SERIES_KEYS = ("service", "entity")
MARKET_KEYS = ("period", "service")

VALUE_TYPE = DecimalType(10, 4)
MAX_NAME_LENGTH = {"entity": 100, "service": 50}


@dataclass(frozen=True)
class TableSpec:
    name: str
    comment: str
    fields: tuple[StructField, ...]
    partition_by: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType(list(self.fields))

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]


@dataclass(frozen=True)
class StarLayout:
    """Table specs for a star schema. Dimension ``x`` has natural key ``x`` and surrogate key ``x_id``.

    If ``versioned_by`` is set, updates are appended with the same id, and the latest by those columns is current.
    """

    dimensions: Mapping[str, TableSpec]
    fact: TableSpec
    versioned_by: tuple[str, ...] = ()

    @property
    def tables(self) -> dict[str, TableSpec]:
        return {**self.dimensions, "fact": self.fact}


def column(name: str, data_type: DataType, comment: str) -> StructField:
    return StructField(name, data_type, metadata={"comment": comment})


PERIOD = column("period", DateType(), "First day of the month reported on")
SERVICE = column("service", StringType(), "Service code, such as SMP")
ENTITY = column("entity", StringType(), "Operator name, exactly as published")
YEAR = column("year", IntegerType(), "Calendar year of the period")
VALUE = column("value", VALUE_TYPE, "The indicator, to four decimal places")
READING_ID = column("reading_id", LongType(), "The feed message that gave the value")
RECEIVED_AT = column(
    "received_at", TimestampNTZType(), "When that message was received"
)

_FACT_ID = column("fact_id", LongType(), "Surrogate key of the figure")
_PERIOD_ID = column("period_id", LongType(), "Surrogate key of the month")
_SERVICE_ID = column("service_id", LongType(), "Surrogate key of the service")
_ENTITY_ID = column("entity_id", LongType(), "Surrogate key of the operator")
_METRIC_ID = column("metric_id", LongType(), "Surrogate key of the metric")
_FACT_KEYS = (_FACT_ID, _PERIOD_ID, _SERVICE_ID, _ENTITY_ID)

# Sources are published per service and year, so facts are partitioned and reloaded the same way.
INDICATOR_STAR = StarLayout(
    dimensions={
        "period": TableSpec(
            "dim_period",
            "One row per month with figures",
            (
                _PERIOD_ID,
                PERIOD,
                YEAR,
                column("month", IntegerType(), "Month number, 1 to 12"),
            ),
        ),
        "service": TableSpec(
            "dim_service", "One row per service", (_SERVICE_ID, SERVICE)
        ),
        "entity": TableSpec(
            "dim_entity", "One row per operator name", (_ENTITY_ID, ENTITY)
        ),
    },
    fact=TableSpec(
        "fact",
        "One figure per month, service and operator",
        (*_FACT_KEYS, VALUE, YEAR),
        partition_by=("service_id", "year"),
    ),
)

# A star schema updated from the feed also tracks the source reading of each fact.
FEED_STAR = replace(
    INDICATOR_STAR,
    fact=replace(
        INDICATOR_STAR.fact, fields=(*_FACT_KEYS, VALUE, READING_ID, RECEIVED_AT, YEAR)
    ),
    versioned_by=("received_at", "reading_id"),
)

# Line and request counts reach the millions and would overflow VALUE_TYPE, so values stay doubles.
ALL_METRICS_STAR = StarLayout(
    dimensions={
        **INDICATOR_STAR.dimensions,
        "metric": TableSpec(
            "dim_metric",
            "One row per metric name",
            (
                _METRIC_ID,
                column("metric", StringType(), "Metric name, without outer spaces"),
            ),
        ),
    },
    fact=replace(
        INDICATOR_STAR.fact,
        comment="One figure per month, service, operator and metric",
        fields=(
            *_FACT_KEYS,
            _METRIC_ID,
            column("value", DoubleType(), "As published"),
            YEAR,
        ),
    ),
)
