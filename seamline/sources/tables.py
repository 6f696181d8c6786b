"""Source tables stored as Parquet files in one directory.

Each source table ``name`` lives at ``<data_dir>/<name>.parquet``.  Reading
is lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MINES = "mines"
WEATHER_SITES = "weather_sites"
PRODUCTION_LOGS = "production_logs"
EQUIPMENT = "equipment"
EQUIPMENT_SENSORS = "equipment_sensors"
WEATHER_RESPONSES = "weather_responses"

SOURCE_TABLES = (MINES, WEATHER_SITES, PRODUCTION_LOGS, EQUIPMENT, EQUIPMENT_SENSORS, WEATHER_RESPONSES)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One source table of ``data_dir`` as a DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


class SourceTables:
    """Lazy accessors for the mine-operations source tables of one directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
