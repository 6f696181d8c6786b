"""Intermediate tables in the folder that the driver and all executors share, and files that tasks open themselves."""

from __future__ import annotations

import tempfile
import uuid
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path under ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then gets a temporary
    folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="seamline-")
        spark.conf.set("spark.checkpoint.dir", base)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back.

    What follows reads the files instead of repeating the work, also after an
    executor is lost.
    """
    path = shared_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@lru_cache(maxsize=16)
def _store(root: str) -> tuple[fs.FileSystem, str]:
    if root == "file:":
        return fs.LocalFileSystem(), ""
    store, path = fs.FileSystem.from_uri(root.replace("s3a://", "s3://") + "/")
    return store, path.rstrip("/")


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark lists it, and the file's name there."""
    scheme, rest = path.split(":", 1)
    host, name = rest[2:].split("/", 1) if rest.startswith("//") else ("", rest.lstrip("/"))
    store, top = _store(f"{scheme}://{host}" if scheme != "file" else "file:")
    return store, f"{top}/{name}"


def reachable(path: str) -> bool:
    try:
        store, name = located(path)
        return store.get_file_info(name).is_file
    except (OSError, pa.ArrowException):
        return False
