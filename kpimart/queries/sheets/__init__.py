"""Queries over sheets already loaded as tables: the cell archive and the month-per-column tables."""

from pyspark.sql import DataFrame, SparkSession

from kpimart.operators import requests, sheet_audit, wide
from kpimart.plans.transform import transform_archive, transform_wide
from kpimart.runtime import new_scratch_path
from kpimart.sources.tables import read_table, read_wide_tables


def _read_sheet_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_cells")


def sheets_to_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform month-per-column sheets into typed observations of the target metric."""
    return transform_wide(read_wide_tables(spark, data_dir))


def empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile column completeness per sheet, and flag the columns dropped as empty."""
    return wide.profile_column_completeness(read_wide_tables(spark, data_dir))


def stack_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the yearly sheets by column name, dropping blank rows."""
    return wide.stack_sheets(read_wide_tables(spark, data_dir))


def unpivot_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot mixed-type month columns into one row per cell, including empty cells."""
    return wide.unpivot_months(read_wide_tables(spark, data_dir))


def fill_down_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the operator for rows that a load would drop because of merged or blank entity cells."""
    return wide.forward_fill_entities(read_wide_tables(spark, data_dir))


def cells_to_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the archived cells as observations, quarantining cells with invalid labels."""
    return transform_archive(
        _read_sheet_archive(spark, data_dir), new_scratch_path(spark, "observations")
    )


def month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each header with its parsed month. Unparseable headers would fail a strict load."""
    return sheet_audit.build_label_catalog(_read_sheet_archive(spark, data_dir))


def metric_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archive's metrics, with the target metric variants that the exact-match filter misses."""
    return sheet_audit.build_metric_catalog(_read_sheet_archive(spark, data_dir))


def coerce_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each cell text to a number and to the mart's decimal type, reporting the reason for any failure."""
    return sheet_audit.build_value_catalog(_read_sheet_archive(spark, data_dir))


def cell_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cells that the transform drops, by file and reason."""
    return sheet_audit.audit_dropped_cells(_read_sheet_archive(spark, data_dir))


def sheet_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check headers against the year in each file name for invalid, duplicate, out-of-year and missing months."""
    return sheet_audit.audit_headers(_read_sheet_archive(spark, data_dir))


def observation_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys, distinguishing matching values from conflicting ones."""
    return sheet_audit.find_observation_conflicts(_read_sheet_archive(spark, data_dir))


def approx_operator_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of operators reporting each metric, per service and overall."""
    return sheet_audit.estimate_entity_counts(_read_sheet_archive(spark, data_dir))


def weighted_market_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market rate weighted by each operator's request count, along with the unweighted mean."""
    return requests.compute_weighted_market_mean(_read_sheet_archive(spark, data_dir))


def rate_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published rates that do not reconcile with their published request counts."""
    return requests.find_rate_discrepancies(_read_sheet_archive(spark, data_dir))
