"""Token counts of documents in flat token files that have no index.

A token file is a run of little-endian ids; an end-of-document id closes each
document.  Files are searched block by block, all ids of a block at once, and
tasks read only the byte ranges of their own blocks, however large a file is.  A
document may go on over any number of blocks, so every block reports the tokens
behind its last separator, and a prefix scan over a file's blocks adds them to
the document that the next separator closes.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seamline.llm.storage import located, reachable

#: Ids that are searched at a time.
BLOCK = 1 << 20
#: Bytes that a task reads, about.
TASK_BYTES = 1 << 25


def count_tokens(spark: SparkSession, path: str, separator: int, width: int = 2, block: int = BLOCK) -> DataFrame:
    """One row for every document of the token files under ``path``.

    Columns: ``file``, ``document`` (its number in the file, from 0), ``start``
    (ids before it) and ``n_tokens`` (without the separator).  ``width`` is the
    number of bytes of an id.  Two separators in a row enclose an empty
    document; ids behind the last separator are a document too.  A file whose
    size is no multiple of ``width`` is refused.  Only in stores that pyarrow
    cannot open does Spark load files whole, which it refuses from 2 GB on.
    """
    kind = np.dtype(f"<u{width}")

    step = block * width

    def searched(file: str, size: int, at: int, data: pa.Buffer) -> pa.RecordBatch:
        if size % width:
            raise ValueError(f"{file}: {size} bytes are no whole number of ids")
        if data.size != min(step, size - at):
            raise ValueError(f"{file}: ends before its {size} bytes")
        ids = np.frombuffer(data, kind)
        ends = np.flatnonzero(ids == separator)
        lengths = np.diff(ends, prepend=-1) - 1
        rest = len(ids) - (ends[-1] + 1 if len(ends) else 0)
        return pa.RecordBatch.from_arrays(
            [pa.array([file]), pa.array([at // step]), pa.array([at // width]), pa.array([int(rest)]),
             pa.array([at + data.size == size]), pa.array([lengths], pa.list_(pa.int64()))],
            names=["file", "block", "at", "rest", "last", "lengths"])

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, size, at in zip(*(x.to_pylist() for x in batch.columns)):
                store, name = located(file)
                with store.open_input_file(name) as f:
                    f.seek(at)
                    data = f.read_buffer(min(step, size - at))
                yield searched(file, size, at, data)

    def cut_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = content.as_buffer()
                for at in range(0, data.size, step):
                    yield searched(file, data.size, at, data.slice(at, min(step, data.size - at)))

    schema = "file string, block long, at long, rest long, last boolean, lengths array<long>"
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    known = files.agg(F.min("path").alias("path"), F.sum("length").alias("size")).first()
    if known["path"] is None or reachable(known["path"]):
        starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(step).cast("long")))
        # Spark lists a file in one task; its blocks are dealt out to as many as its size asks for.
        found = (files.select("path", "length", starts.alias("at")).repartition(-(-(known["size"] or 1) // TASK_BYTES))
                 .mapInArrow(read_ranges, schema))
    else:
        found = files.select("path", "content").mapInArrow(cut_contents, schema)
    in_order = Window.partitionBy("file").orderBy("block")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    closed = F.size("lengths") > 0
    # Blocks without a separator continue the last one that has one.
    scanned = (found.withColumn("run", F.sum(closed.cast("long")).over(in_order))
               .withColumn("open", F.sum("rest").over(Window.partitionBy("file", "run").orderBy("block")))
               .withColumn("carried", F.coalesce(F.lag("open").over(in_order), F.lit(0).cast("long")))
               .withColumn("first", F.coalesce(F.sum(F.size("lengths").cast("long")).over(earlier), F.lit(0).cast("long"))))
    lengths = F.transform("lengths", lambda n, i: F.when(i == 0, n + F.col("carried")).otherwise(n))
    tail = F.when(F.col("last") & (F.col("open") > 0), F.array("open")).otherwise(F.array().cast("array<long>"))
    documents = scanned.select("file", "first", (F.col("at") - F.col("carried")).alias("from"),
                               F.posexplode(F.concat(lengths, tail)).alias("i", "n_tokens"))
    before = F.sum(F.col("n_tokens") + 1).over(
        Window.partitionBy("file", "first", "from").orderBy("i").rowsBetween(Window.unboundedPreceding, -1))
    return documents.select("file", (F.col("first") + F.col("i")).alias("document"),
                            (F.col("from") + F.coalesce(before, F.lit(0))).alias("start"), "n_tokens")
