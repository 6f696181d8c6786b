"""Latest weather per site and day, upserted as responses stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seamline.operators.weather import daily_weather, latest_weather
from seamline.warehouse import Warehouse


def start_weather_rows(responses: DataFrame, wh: Warehouse, table: str, checkpoint: str) -> StreamingQuery:
    """Upsert the unpacked daily rows of each batch, keyed by site, day and response.

    Every version keeps only the latest response per site and day (see
    :func:`latest_from_rows`), so the table stays one row per key while the
    order of arrival does not matter.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = daily_weather(batch)
        if wh.exists(table):
            fresh = fresh.unionByName(wh.table(table))
        wh.publish(table, keep_latest_rows(fresh))
    return (responses.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def keep_latest_rows(rows: DataFrame) -> DataFrame:
    """Daily rows reduced to the latest response per site and day."""
    kept = rows.groupBy("site_id", "date").agg(
        F.max_by(F.struct("request_id", "fetched_at", "temperature_2m_mean", "precipitation_sum"),
                 F.struct("fetched_at", "request_id")).alias("_k"))
    return kept.select(F.col("_k.request_id").alias("request_id"), "site_id",
                       F.col("_k.fetched_at").alias("fetched_at"), "date",
                       F.col("_k.temperature_2m_mean").alias("temperature_2m_mean"),
                       F.col("_k.precipitation_sum").alias("precipitation_sum"))


def latest_from_rows(rows: DataFrame) -> DataFrame:
    """The latest-weather view (with rain class) of the upserted table."""
    return latest_weather(rows)
