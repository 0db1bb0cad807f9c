"""Append staged operators and facts with preassigned ids, enforcing the mart's constraints."""

from pyspark.sql import DataFrame

from kpimart.operators.staging import (
    filter_accepted,
    validate_staged_entities,
    validate_staged_facts,
    rejected,
)
from kpimart.runtime import run_concurrently, written
from kpimart.storage.folders import (
    validate_folder_name,
    escape_glob,
    read_marker,
    write_marker,
)
from kpimart.storage.mart import Mart

_VALIDATED = "judged"


def _append_validated(
    mart: Mart, delivery_id: str, table_name: str, validated: DataFrame
) -> DataFrame:
    """Persist validation results, or reuse an earlier run's, then append accepted rows and quarantine the rest."""
    folder = f"{mart.folder}/deliveries/{validate_folder_name(delivery_id)}"
    marker_path = f"{folder}/{table_name}.state"
    if read_marker(mart.spark, marker_path) == _VALIDATED:
        validated = mart.spark.read.schema(validated.schema).parquet(
            escape_glob(f"{folder}/{table_name}")
        )
    else:
        validated = written(validated, folder, table_name)
        write_marker(mart.spark, marker_path, _VALIDATED)

    table = mart.tables[table_name]
    new_rows = filter_accepted(validated).join(
        table.read(), f"{table_name}_id", "left_anti"
    )
    run_concurrently(
        mart.spark,
        [
            lambda: table.append(new_rows),
            lambda: mart.quarantine(
                f"staged_{table_name}", delivery_id, rejected(validated)
            ),
        ],
    )
    return validated


def append_staged(
    mart: Mart, entities: DataFrame, facts: DataFrame, delivery_id: str
) -> DataFrame:
    """Append the valid entities, then the valid facts, and quarantine the rest.

    Returns every distinct staged fact with its ``status``. ``delivery_id`` identifies this batch of staged
    rows. Validation results are persisted before each append, so a rerun does not reject previously
    appended rows as duplicates and only appends those still missing.
    """
    star = mart.read_for_update()
    _append_validated(
        mart,
        delivery_id,
        "entity",
        validate_staged_entities(entities, star.dimensions["entity"]),
    )
    star = mart.read()
    return _append_validated(
        mart, delivery_id, "fact", star.with_year(validate_staged_facts(facts, star))
    )
