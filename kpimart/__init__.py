"""Load monthly KPIs from spreadsheets into a star schema and report on them with Spark."""

__version__ = "0.1.0"
