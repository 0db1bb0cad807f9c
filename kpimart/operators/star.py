"""Convert between flat observations and a star schema: dimensions, surrogate keys and denormalisation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, month, struct, when, year

from kpimart.operators.groups import broadcast_if_small
from kpimart.operators.numbering import number_rows_by_group, number_rows
from kpimart.schema import GRAIN

_MAX_BROADCAST_MEMBERS = 10_000


@dataclass(frozen=True)
class Star:
    """A fact table and its dimensions. Dimension ``x`` has members in ``x`` and ids in ``x_id``."""

    dimensions: Mapping[str, DataFrame]
    fact: DataFrame

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> "Star":
        """Build a star from tables keyed by name, where ``fact`` is the fact table."""
        return cls(
            {name: table for name, table in tables.items() if name != "fact"},
            tables["fact"],
        )

    @property
    def tables(self) -> dict[str, DataFrame]:
        """All tables keyed by name, dimensions first."""
        return {**self.dimensions, "fact": self.fact}

    @property
    def grain_ids(self) -> list[str]:
        return [f"{name}_id" for name in self.dimensions]

    def facts(self) -> DataFrame:
        """Inner-join the fact table to every dimension.

        No join hints are used, so Spark broadcasts a dimension only if it is small enough.
        """
        joined = self.fact.drop("year")
        for name, dimension in self.dimensions.items():
            joined = joined.join(dimension, f"{name}_id")
        return joined

    def flat(self) -> DataFrame:
        """Return denormalised facts with members and value first, then calendar columns and ids."""
        return self.facts().select(
            *self.dimensions, "value", "year", "month", "fact_id", *self.grain_ids
        )

    def valued_facts(self) -> DataFrame:
        """Return the facts with a non-null value."""
        return self.facts().filter(col("value").isNotNull())

    def with_year(self, fact_rows: DataFrame) -> DataFrame:
        """Add the ``year`` partition column if it is missing; null for an unknown period."""
        if "year" in fact_rows.columns:
            return fact_rows
        return fact_rows.join(
            self.dimensions["period"].select("period_id", "year"), "period_id", "left"
        )

    def plus(self, **new_rows: DataFrame) -> "Star":
        """Return a new star with rows appended to the named tables, without validation."""
        tables = self.tables
        for name, df in new_rows.items():
            tables[name] = tables[name].unionByName(df, allowMissingColumns=True)
        return Star.of(tables)


def keys_with_entity_id(facts: DataFrame, keys: Sequence[str]) -> list[str]:
    """Prepend ``entity_id`` to ``keys`` if the facts have that column. ``keys`` must include the entity.

    The groups are unchanged, but facts already partitioned by id for a join with a large entity
    dimension avoid another shuffle and sort on a numeric key.
    """
    return ["entity_id", *keys] if "entity_id" in facts.columns else list(keys)


def extract_distinct_members(
    observations: DataFrame, dimension_names: Sequence[str] = GRAIN
) -> DataFrame:
    """Extract the distinct ``dimension`` and ``member`` string pairs of all dimensions in a single pass."""
    pairs = (
        struct(lit(name).alias("dimension"), col(name).cast("string").alias("member"))
        for name in dimension_names
    )
    return observations.select(inline(array(*pairs))).distinct()


def union_dimension_members(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Union the dimension tables as ``dimension``, ``member`` (string) and ``member_id``."""
    return reduce(
        DataFrame.unionByName,
        (
            table.select(
                lit(name).alias("dimension"),
                col(name).cast("string").alias("member"),
                col(f"{name}_id").alias("member_id"),
            )
            for name, table in dimensions.items()
        ),
    )


def assign_surrogate_keys(
    members: DataFrame, id_offsets: Mapping[str, int]
) -> DataFrame:
    """Assign dense ids to each dimension's members in code point order; periods get ``year`` and ``month``."""
    period = when(col("dimension") == "period", col("member").try_cast("date"))
    keyed_members = number_rows_by_group(
        members, "dimension", ["member"], "member_id", id_offsets
    )
    return keyed_members.withColumns({"year": year(period), "month": month(period)})


def select_dimension_table(keyed_members: DataFrame, name: str) -> DataFrame:
    """Select one dimension's rows from ``keyed_members``, using that dimension's column names."""
    df = keyed_members.filter(col("dimension") == name).withColumnRenamed(
        "member_id", f"{name}_id"
    )
    if name == "period":
        return df.select(
            "period_id", col("member").try_cast("date").alias("period"), "year", "month"
        )
    return df.select(f"{name}_id", col("member").alias(name))


def lookup_dimension_ids(
    df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Look up each row's surrogate key in every dimension; unmatched members get null."""
    # Join the entity first: during its shuffle, AQE detects that the other dimensions are small.
    for name in sorted(dimensions, key=lambda name: name != "entity"):
        df = df.join(dimensions[name].select(name, f"{name}_id"), name, "left")
    return df


def build_star(
    observations: DataFrame,
    dimension_names: Sequence[str] = GRAIN,
    prepartitioned: DataFrame | None = None,
) -> Star:
    """Split observations into dimensions and a fact table, with ids 1..n in each.

    Ids follow member sort order, so they are deterministic regardless of input order or partitioning.
    The observations are read twice: checkpoint them if they are expensive to compute.

    ``prepartitioned`` holds additional observations, already partitioned by entity, whose ids are
    looked up without a reshuffle.
    """
    all_observations = (
        observations
        if prepartitioned is None
        else observations.unionByName(prepartitioned)
    )
    members = assign_surrogate_keys(
        extract_distinct_members(all_observations, dimension_names),
        dict.fromkeys(dimension_names, 0),
    )
    dimensions = {
        name: select_dimension_table(members, name) for name in dimension_names
    }
    if prepartitioned is None:
        keyed = lookup_dimension_ids(observations, dimensions)
    else:
        # Broadcast explicitly: without an entity shuffle, AQE would detect the small dimensions too late.
        broadcast_dims = {
            name: broadcast_if_small(dimensions[name], _MAX_BROADCAST_MEMBERS)
            for name in dimension_names
            if name != "entity"
        }
        keyed = lookup_dimension_ids(
            observations, dimensions | broadcast_dims
        ).unionByName(lookup_dimension_ids(prepartitioned, dimensions | broadcast_dims))
    keyed = keyed.withColumn("year", year("period")).drop(*dimension_names)
    return Star(
        dimensions,
        number_rows(keyed, [f"{name}_id" for name in dimension_names], "fact_id"),
    )
