"""Storage layer: the mart's Parquet tables, SQL views, file exports and relational databases."""
