"""Write and read the star schema and both reports in a relational database, using JDBC on the executors."""

import hashlib
from collections.abc import Iterable, Mapping
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from kpimart.functions.text import quoted
from kpimart.operators.market import compute_relative_performance
from kpimart.operators.ranking import monthly_ranking
from kpimart.operators.star import Star
from kpimart.preset import TELECOM, Preset
from kpimart.runtime import checkpointed, is_single_machine, run_concurrently
from kpimart.schema import GRAIN, INDICATOR_STAR
from kpimart.storage.database_schema import (
    MARKET_REPORT,
    RANKING_REPORT,
    PublishedTable,
    create_statements,
    delimited,
    published_tables,
    sql_type,
)

_JDBC_CONF_PREFIX = "spark.kpimart.jdbc."
_MAX_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A database defined by its JDBC URL, additional Spark JDBC options and connection count."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Return the database configured by ``spark.kpimart.jdbc.url``, ``.user``, etc., or None if no URL is set."""
        conf_items = spark.conf.getAll.items()
        options = {
            key.removeprefix(_JDBC_CONF_PREFIX): value
            for key, value in conf_items
            if key.startswith(_JDBC_CONF_PREFIX)
        }
        if "url" not in options:
            return None
        url = options.pop("url")
        connections = int(options.pop("connections", cls.connections))
        return cls(url, options, connections)

    @classmethod
    def embedded(cls, spark: SparkSession, name: str) -> "Database":
        """Return an in-memory Derby database that is local to this process and opens no port."""
        if not is_single_machine(spark):
            raise RuntimeError(
                "executors on a cluster cannot share an embedded database; give a JDBC address"
            )
        # Prevent Derby from creating a log file in the working directory.
        system_properties = spark._jvm.java.lang.System.getProperties()
        system_properties.putIfAbsent(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(f"jdbc:derby:memory:{name};create=true", connections=2)

    @classmethod
    def configured_or_embedded(cls, spark: SparkSession, source: str) -> "Database":
        """Return the session's configured database, falling back to an embedded one keyed by ``source``."""
        return cls.from_settings(spark) or cls.embedded(
            spark, f"mart_{hashlib.sha256(source.encode()).hexdigest()}"
        )

    @property
    def product(self) -> str:
        return self.url.split(":")[1]

    def execute(self, spark: SparkSession, statements: Iterable[str]) -> None:
        """Execute SQL statements in a single transaction, discarding any results."""
        jvm = spark._jvm
        scala_options = jvm.PythonUtils.toScalaMap(dict(self.options))
        jdbc_options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", scala_options
        )
        connection_factory = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).createConnectionFactory(jdbc_options)
        with closing(connection_factory.apply(-1)) as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    jdbc_statement.execute(sql)
                connection.commit()
            finally:
                connection.rollback()

    def create_tables(self, spark: SparkSession, preset: Preset = TELECOM) -> None:
        """Create any missing tables with their primary, unique and foreign keys."""
        tables = published_tables(preset)
        for key, table in tables.items():
            try:
                self.execute(spark, [f"SELECT 1 FROM {table.name} WHERE 1 = 0"])
            except Py4JJavaError:
                self.execute(spark, create_statements(key, tables, self.product))

    def publish(self, star: Star, preset: Preset = TELECOM) -> None:
        """Overwrite the four star schema tables and both reports, excluding facts with a missing dimension.

        Executors load staging tables, then a single transaction swaps in all rows, dimensions first. Clients
        never see a mix of two loads, and an interruption or key violation leaves the previous rows intact.
        """
        spark = star.fact.sparkSession
        tables = published_tables(preset)
        self.create_tables(spark, preset)
        facts_df = checkpointed(
            star.facts().select("fact_id", *star.grain_ids, *GRAIN, "value")
        )
        table_dfs = {
            **star.dimensions,
            "fact": facts_df,
            MARKET_REPORT: checkpointed(
                compute_relative_performance(facts_df, preset.named_entities)
            ),
            RANKING_REPORT: checkpointed(monthly_ranking(facts_df)),
        }
        statements = [
            f"DELETE FROM {table.name}" for table in reversed(tables.values())
        ]
        for key, (name, identifiers, _) in tables.items():
            self.replace_table(
                f"{name}_incoming", table_dfs[key].select(*map(quoted, identifiers))
            )
            target_columns = ", ".join(identifiers.values())
            source_columns = ", ".join(map(delimited, identifiers))
            statements.append(
                f"INSERT INTO {name} ({target_columns}) SELECT {source_columns} FROM {name}_incoming"
            )
            statements.append(f"DROP TABLE {name}_incoming")
        self.execute(spark, statements)

    def read(self, spark: SparkSession) -> Star:
        """Read the published star schema. Each table is read in parallel, partitioned by ID range."""
        tables = published_tables(TELECOM)
        read_tasks = (
            partial(self._read, spark, tables[name], f"{name}_id")
            for name in INDICATOR_STAR.tables
        )
        return Star.of(
            dict(zip(INDICATOR_STAR.tables, run_concurrently(spark, read_tasks)))
        )

    def read_reports(
        self, spark: SparkSession, preset: Preset = TELECOM
    ) -> tuple[DataFrame, DataFrame]:
        """Read the published market and ranking reports, mapping their labels back to internal column names."""
        tables = published_tables(preset)
        return self._read(spark, tables[MARKET_REPORT]), self._read(
            spark, tables[RANKING_REPORT], "rank"
        )

    def replace_table(self, table: str, df: DataFrame) -> None:
        """Overwrite ``table`` with ``df``, creating the table if needed. ``df`` is evaluated more than once."""
        options = {
            "url": self.url,
            "dbtable": table,
            "truncate": "true",
            "batchsize": "10000",
        }
        if string_columns := [
            name for name, data_type in df.dtypes if data_type == "string"
        ]:
            column_definitions = (
                f"{quoted(name)} {sql_type(name, StringType(), self.product)}"
                for name in string_columns
            )
            options["createTableColumnTypes"] = ", ".join(column_definitions)
        repartitioned_df = df.repartition(self.connections, *map(quoted, df.columns))
        writer = (
            repartitioned_df.write.format("jdbc")
            .mode("overwrite")
            .options(**{**options, **self.options})
        )

        # Verify the row count: if an executor dies just after committing, the retried task inserts duplicates.
        expected_count = df.count()
        for _ in range(_MAX_WRITE_ATTEMPTS):
            writer.save()
            if self._ask(df.sparkSession, f"SELECT COUNT(*) AS n FROM {table}") == (
                expected_count,
            ):
                return
        raise RuntimeError(
            f"{table} does not hold the {expected_count} rows written to it"
        )

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return (
            spark.read.format("jdbc")
            .options(url=self.url, fetchsize="10000")
            .options(**self.options)
        )

    def _ask(self, spark: SparkSession, query: str) -> tuple:
        return tuple(self._reader(spark).option("query", query).load().first())

    def _read(
        self,
        spark: SparkSession,
        table: PublishedTable,
        partition_column: str | None = None,
    ) -> DataFrame:
        select_list = ", ".join(
            f"{identifier} AS {delimited(name)}"
            for name, identifier in table.identifiers.items()
        )
        reader = self._reader(spark).option(
            "dbtable", f"(SELECT {select_list} FROM {table.name}) published"
        )
        if partition_column:
            key = table.identifiers[partition_column]
            lower_bound, upper_bound = self._ask(
                spark, f"SELECT MIN({key}) AS low, MAX({key}) AS high FROM {table.name}"
            )
            partition_options = {
                "partitionColumn": partition_column,
                "lowerBound": lower_bound or 0,
                "upperBound": upper_bound or 0,
            }
            reader = reader.options(numPartitions=self.connections, **partition_options)
        return reader.load().select(
            *(col(quoted(name)).cast(table.types[name]) for name in table.identifiers)
        )
