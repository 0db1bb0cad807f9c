"""Standalone transform stage: converts sheets already loaded as tables into observations."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from kpimart.operators import cells, wide
from kpimart.preset import TELECOM, Preset
from kpimart.runtime import run_concurrently, written
from kpimart.schema import GRAIN

log = logging.getLogger(__name__)


def transform_wide(
    tables: Mapping[str, DataFrame],
    preset: Preset = TELECOM,
    skip_bad_labels: bool = False,
) -> DataFrame:
    """Unpivot month-per-column tables into observations, logging a warning if none has the target metric.

    A non-empty column with an invalid month label raises ``ValueError``, or is skipped if ``skip_bad_labels`` is set.
    """
    for source, table in tables.items():
        if not skip_bad_labels and (
            invalid_columns := wide.find_invalid_month_columns(table, preset)
        ):
            raise ValueError(
                f"{source} has columns that name no month: {invalid_columns}"
            )
    if all(
        df.isEmpty() for df in wide.select_metric(tables, preset.target_metric).values()
    ):
        log.warning(
            "the metric %r is not in %s", preset.target_metric, ", ".join(tables)
        )
    return wide.to_observations(tables, preset)


def transform_archive(
    archive: DataFrame, location: str, preset: Preset = TELECOM
) -> DataFrame:
    """Write the sheet archive's observations to ``location/observations``, and return them.

    Non-empty cells without a valid month label go to ``location/quarantine``. Both outputs are deduplicated.
    """
    outputs = {
        "observations": cells.to_observations(archive, preset).select(
            *cells.POSITION_COLUMNS, *GRAIN, "value"
        ),
        "quarantine/bad_labels": cells.find_unlabelled_cells(archive, preset),
    }
    write_actions = (
        partial(written, df.distinct(), location, name) for name, df in outputs.items()
    )
    observations, _ = run_concurrently(archive.sparkSession, write_actions)
    return observations
