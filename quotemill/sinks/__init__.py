"""Writers for Parquet tables, CSV exports and databases."""
