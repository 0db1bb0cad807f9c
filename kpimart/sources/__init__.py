"""Data sources: workbook folders, the archive of landed files, Parquet tables and the feed."""
