"""Per-mine daily production kept current from a stream of log entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seamline.functions.numeric import clamp_negative
from seamline.streaming.common import partials_writer, read_partials


def _daily(batch: DataFrame) -> DataFrame:
    return batch.groupBy("mine_id", "date").agg(
        F.sum(clamp_negative(F.col("tons_extracted"))).alias("total_production"),
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("tons_extracted") < 0).alias("negative_entries"),
    )


def start_mine_daily(entries: DataFrame, partials: str, checkpoint: str) -> StreamingQuery:
    """Partial daily totals per batch; back-dated entries land in their own date."""
    return (entries.writeStream.foreachBatch(partials_writer(partials, _daily))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def mine_daily(spark: SparkSession, partials: str) -> DataFrame:
    p = read_partials(spark, partials)
    return p.groupBy("mine_id", "date").agg(
        F.sum("total_production").cast("double").alias("total_production"),
        F.sum("entries").alias("entries"),
        F.sum("negative_entries").alias("negative_entries"),
    )
