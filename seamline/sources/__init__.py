"""Readers for the job's inputs: Parquet source tables, CSV exports, JDBC
databases and the weather HTTP service (called from executors)."""
