"""Readers and writers for CSV files, Parquet and JDBC tables, watermarks and run history."""
