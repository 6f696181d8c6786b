"""Exactly-once loading of files that arrive in a landing folder.

The small files that a load finds are read by one job, each large one by a job of
its own.  They are recorded in a ledger table after their rows are committed.  Rows are written to the bronze folder
partitioned by source file with dynamic partition overwrite, so a load that
stopped half-way is replaced, not doubled, when its files are loaded again; a
file already in the ledger (for instance delivered twice under the same name)
is skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SOURCE_FILE = "_source_file"

#: Bytes from which a file is loaded by a job of its own.
LARGE_FILE = 4_000_000


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Data files directly under ``folder`` (names starting with '_' or '.' skipped)."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isFile()]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def new_files(spark: SparkSession, landing: str, ledger: str) -> list[str]:
    """Names in ``landing`` that the ledger lacks, in order."""
    names = list_files(spark, landing)
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    if not names or not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return names
    found = spark.createDataFrame([(n,) for n in names], f"{SOURCE_FILE} string")
    return sorted(r[0] for r in found.join(spark.read.parquet(ledger), SOURCE_FILE, "left_anti").collect())


def file_size(spark: SparkSession, path: str) -> int:
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).getLen()


def load_new_files(spark: SparkSession, landing: str, bronze: str, ledger: str,
                   file_format: str = "parquet") -> list[str]:
    """Load every file of ``landing`` not yet in the ledger; returns their names."""
    names = new_files(spark, landing, ledger)
    if not names:
        return []
    path = {n: f"{landing.rstrip('/')}/{n}" for n in names}

    def load(some: list[str], source: Column) -> None:
        rows = spark.read.format(file_format).load([path[n] for n in some])
        audited = rows.select(F.uuid().alias("_id"), "*", F.current_timestamp().alias("_created_at"), source.alias(SOURCE_FILE))
        (audited.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(SOURCE_FILE).parquet(bronze))

    # Tasks sort their rows by file before they write them, unless all are from one named file.
    large = [n for n in names if file_size(spark, path[n]) >= LARGE_FILE]
    for name in large:
        load([name], F.lit(name))
    small = sorted(set(names) - set(large))
    if small:
        load(small, F.col("_metadata.file_name"))
    spark.createDataFrame([(n,) for n in names], f"{SOURCE_FILE} string") \
        .withColumn("loaded_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(ledger)
    return names


def read_bronze(spark: SparkSession, bronze: str) -> DataFrame:
    """The loaded rows without the bookkeeping partition column."""
    df = spark.read.parquet(bronze)
    return df.drop(SOURCE_FILE)
