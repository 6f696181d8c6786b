"""Warehouse writes: typed, audited, layer-qualified Parquet tables.

Tables are named ``layer.table`` (``layer_bronze``, ``layer_gold``) and
registered in the session catalog as Parquet tables stored under a
warehouse root (by default the session's ``spark.sql.warehouse.dir``).

Write modes:

* :meth:`Warehouse.replace` -- a new table in place of the old, schema included;
* :meth:`Warehouse.append` -- insert rows, matching columns by name;
* :meth:`Warehouse.append_once` -- insert the rows of a named batch, however often it is sent;
* :meth:`Warehouse.create_ignore` -- create empty from a schema unless present;
* :meth:`Warehouse.publish` -- write a new version beside the old one and
  switch the catalog entry to it, so readers see either the old or the new
  table, never a half-written one; also the way to rewrite a table from a
  query that reads it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field
from typing import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seamline.sources.undeclared import column_types, read_text_columns, typed

BRONZE = "layer_bronze"
SILVER = "layer_silver"
GOLD = "layer_gold"

#: The column that names a row's batch.
BATCH = "_batch"

_KEPT_TYPES = (T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BooleanType,
               T.DoubleType, T.DecimalType)
_INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NESTED_TYPES = (T.StructType, T.MapType, T.ArrayType)


class UnsupportedColumnType(TypeError):
    """A column whose type has no warehouse equivalent."""


def normalize_column(field: T.StructField) -> Column:
    """One column cast to its warehouse type.

    Integers widen to bigint; decimals keep precision and scale; dates,
    timestamps, booleans, doubles and text are kept; floats become
    doubles; NULL-typed columns become text; structs, maps and arrays are
    stored as JSON text that keeps null fields.  Anything else (binary,
    intervals, times) is refused, naming the column.
    """
    c = F.col(f"`{field.name}`")
    kind = field.dataType
    if isinstance(kind, _INTEGER_TYPES):
        out = c.cast("bigint")
    elif isinstance(kind, T.FloatType):
        out = c.cast("double")
    elif isinstance(kind, T.NullType):
        out = c.cast("string")
    elif isinstance(kind, _KEPT_TYPES):
        out = c
    elif isinstance(kind, _NESTED_TYPES):
        out = F.to_json(c, {"ignoreNullFields": "false"})
    else:
        raise UnsupportedColumnType(f"column {field.name!r} has unsupported type {kind.simpleString()}")
    return out.alias(field.name)


def normalize_types(df: DataFrame) -> DataFrame:
    """Cast a dataset to warehouse types (see :func:`normalize_column`)."""
    return df.select(*[normalize_column(f) for f in df.schema.fields])


def with_audit(df: DataFrame) -> DataFrame:
    """Add a random version-4 ``_id`` and the load time as ``_created_at`` and
    ``_updated_at`` (one value for the whole statement)."""
    now = F.current_timestamp()
    return df.select(F.uuid().alias("_id"), "*", now.alias("_created_at"), now.alias("_updated_at"))


#: Rows that one task sorts when a table is compacted.
SORTED_ROWS = 1_000_000


@dataclass
class Warehouse:
    spark: SparkSession
    root: str | None = None
    _written: dict[str, str] = field(default_factory=dict, init=False, repr=False)
    _replaced: list[str] = field(default_factory=list, init=False, repr=False)

    def __post_init__(self) -> None:
        if self.root is None:
            self.root = self.spark.conf.get("spark.sql.warehouse.dir")
        self.root = self.root.rstrip("/")

    # -- naming -------------------------------------------------------------
    def location(self, name: str) -> str:
        layer, table = name.split(".", 1)
        return f"{self.root}/{layer}/{table}"

    def ensure_layer(self, layer: str) -> None:
        """Create a layer (database) unless it exists."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(name)

    def table(self, name: str) -> DataFrame:
        """Read a table by its layer-qualified name.

        A table that this object has written is read as it wrote it, also when
        another run has replaced it since.
        """
        version = self._written.get(name)
        return self.spark.read.parquet(version) if version else self.spark.table(name)

    # -- write modes --------------------------------------------------------
    def replace(self, name: str, df: DataFrame) -> None:
        """Drop and recreate ``name`` from ``df``, schema included; see :meth:`publish`."""
        self.publish(name, df)

    def append(self, name: str, df: DataFrame) -> None:
        """Insert rows into an existing table, matching columns by name."""
        target = self.spark.table(name).columns
        df.select(*[F.col(f"`{c}`") for c in target]).write.insertInto(name)

    def append_once(self, name: str, batch: str, df: DataFrame) -> None:
        """Add the rows of ``batch``, replacing those that an earlier or stopped call has added for it.

        The table is made if need be.  It keeps the batch in the column ``_batch``.
        """
        rows = df.withColumn(BATCH, F.lit(batch))
        if not self.exists(name):
            self.ensure_layer(name.split(".", 1)[0])
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
            path = f"{self.location(name)}/_batches_{uuid.uuid4().hex}"
            self.spark.sql(f"CREATE TABLE {name} ({columns}) USING PARQUET PARTITIONED BY ({BATCH}) LOCATION '{path}'")
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH) \
            .parquet(self.current_version(name))
        self.spark.catalog.recoverPartitions(name)
        self.spark.catalog.refreshTable(name)

    def create_ignore(self, name: str, schema: T.StructType) -> None:
        """Create ``name`` empty with ``schema`` unless it already exists."""
        self.ensure_layer(name.split(".", 1)[0])
        if not self.exists(name):
            self.publish(name, self.spark.createDataFrame([], schema))

    def publish(self, name: str, df: DataFrame, label: str = "") -> None:
        """Write ``df`` as a new version of ``name`` and switch the table to it.

        The data is complete on storage before the catalog entry moves, so
        readers never see a partial table, ``df`` may read ``name``, and runs
        that write the same table at once do not disturb each other: the table
        ends as one of them.  Earlier versions stay until they are removed by
        :meth:`remove_replaced` or with the storage's own tools.  ``label``
        begins the name of the version's folder.
        """
        self.ensure_layer(name.split(".", 1)[0])
        version = f"{self.location(name)}/_v_{label}{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(version)
        replaced = self._written.get(name)
        self.switch(name, version)
        if replaced:
            self._replaced.append(replaced)

    def current_version(self, name: str) -> str:
        """The folder that a table's catalog entry leads to."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'")
        return rows.first()["data_type"]

    def switch(self, name: str, version: str) -> None:
        """Point the table ``name`` to a folder that holds a finished version of it."""
        if self.exists(name) and not self._same_schema(name, version):
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        columns = self.spark.read.parquet(version).schema.toDDL()
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING PARQUET LOCATION '{version}'")
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
        self.spark.catalog.refreshTable(name)
        self._written[name] = version

    def compact(self, name: str, order: Sequence[str], most_files: int) -> None:
        """Rewrite a table of many small files as at most ``most_files``, ordered by ``order`` within and across files.

        Readers then skip the files and row groups that cannot hold what they
        look for.  The old files stay current until all new ones are written.

        A task sorts about :data:`SORTED_ROWS` rows and packs them into blocks.  A
        file takes the blocks of several such tasks in order, so that it can be of
        any size while no task holds its rows.
        """
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part = TaskContext.get().partitionId()
            for number, batch in enumerate(batches):
                out = pa.BufferOutputStream()
                pq.write_table(pa.Table.from_batches([batch]), out, compression="zstd")
                yield pa.record_batch([pa.array([part], pa.int32()), pa.array([number], pa.int32()),
                                       pa.array([out.getvalue().to_pybytes()])], ["part", "number", "block"])

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in batch.column("block"):
                    yield from pq.ParquetFile(pa.BufferReader(block.as_buffer())).iter_batches()

        rows = self.table(name)
        parts = most_files * (1 + rows.count() // (most_files * SORTED_ROWS))
        blocks = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order) \
            .mapInArrow(pack, "part int, number int, block binary")
        file = F.floor(F.col("part") * most_files / parts).cast("int")
        in_order = blocks.repartitionById(most_files, file).sortWithinPartitions("part", "number")
        self.publish(name, in_order.mapInArrow(unpack, rows.schema))

    def numbered_rows(self, name: str) -> DataFrame:
        """The rows of a table with ``file_no``, the place of their file in the table, from 1."""
        rows = self.table(name)
        names = sorted(path.rsplit("/", 1)[1] for path in rows.inputFiles())
        at = F.array_position(F.array(*[F.lit(x) for x in names]), F.element_at(F.split(F.input_file_name(), "/"), -1))
        return rows.select("*", at.cast("int").alias("file_no"))

    def take_snapshot(self, name: str, day: dt.date, snapshot: DataFrame, key: str) -> None:
        """Add a source table's state on ``day`` to its history.

        The history has a row for every version of an entry, with the day of its
        first snapshot in ``valid_from`` and in ``valid_to`` that of the first
        one without it.  A snapshot is compared with the open versions only.
        """
        columns = snapshot.columns
        today = F.lit(day)
        fresh = snapshot.select("*", today.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
        if not self.exists(name):
            self.publish(name, fresh)
            return
        history = self.table(name)
        open_rows = history.where("valid_to is null").select(F.col(key).alias("_key"), F.struct(*history.columns).alias("_old"))
        both = open_rows.join(fresh.select(F.col(key).alias("_key"), F.struct(*fresh.columns).alias("_new")), "_key", "full")
        same = F.struct(*[F.col(f"_old.{c}") for c in columns]).eqNullSafe(F.struct(*[F.col(f"_new.{c}") for c in columns]))
        gone = F.when(~same, F.col("_old").withField("valid_to", today)).otherwise(F.col("_old"))
        versions = F.array(F.when(F.col("_old").isNotNull(), gone), F.when(~same, F.col("_new")))
        changed = both.select(F.explode(F.array_compact(versions)).alias("_row")).select("_row.*")
        self.publish(name, history.where("valid_to is not null").unionByName(changed))

    def remove_replaced(self) -> int:
        """Delete the versions that this object wrote and has replaced since; returns their number.

        Nothing may still read them.
        """
        jvm, conf = self.spark._jvm, self.spark._jsparkSession.sessionState().newHadoopConf()
        removed = len(self._replaced)
        while self._replaced:
            path = jvm.org.apache.hadoop.fs.Path(self._replaced.pop())
            path.getFileSystem(conf).delete(path, True)
        return removed

    def _same_schema(self, name: str, version: str) -> bool:
        old = self.spark.table(name).schema
        new = self.spark.read.parquet(version).schema
        return [(f.name, f.dataType) for f in old] == [(f.name, f.dataType) for f in new]

    # -- higher level -------------------------------------------------------
    def materialize(self, statements: Sequence[tuple[str, str]]) -> None:
        """Run ``(table, SELECT)`` statements in order, each replacing its table."""
        for name, select in statements:
            self.publish(name, self.spark.sql(select))

    def delete_matching(self, name: str, keys: DataFrame, key: str = "_id") -> None:
        """Rewrite ``name`` without the rows whose ``key`` appears in ``keys``.

        NULL keys never match and repeated keys delete nothing extra
        (anti-join semantics).
        """
        remaining = self.table(name).join(keys.select(key).filter(F.col(key).isNotNull()), key, "left_anti")
        self.publish(name, remaining.select(*self.table(name).columns))

    def merge_by_key(self, name: str, updates: DataFrame, key: str | Sequence[str],
                     retract: DataFrame | None = None) -> None:
        """Upsert ``updates`` into ``name`` by ``key``; also drop rows whose
        key appears in ``retract``.  The table is rewritten as a new version."""
        keys = [key] if isinstance(key, str) else list(key)
        current = self.table(name)
        gone = updates.select(*keys)
        if retract is not None:
            gone = gone.unionByName(retract.select(*keys))
        kept = current.join(gone.distinct(), keys, "left_anti").select(*current.columns)
        self.publish(name, kept.unionByName(updates.select(*current.columns)))

    def land_undeclared(self, paths: Mapping[str, str], layer: str = BRONZE) -> DataFrame:
        """Land CSV exports without declared columns, one table per file, with the types found.

        ``paths`` maps table names to files.  Returns a row per table and column:
        ``table_name, column_name, position, column_type, filled``.
        """
        report = []
        for table, path in paths.items():
            text = read_text_columns(self.spark, path)
            types = column_types(text)
            self.replace(f"{layer}.csv_{table}", typed(text, types))
            report += [(table, *found) for found in types]
        return self.spark.createDataFrame(
            report, "table_name string, column_name string, position int, column_type string, filled bigint")

    def ingest(self, sources: Mapping[str, DataFrame], layer: str = BRONZE) -> DataFrame:
        """Land each named source as a typed, audited table of ``layer``.

        Returns ``(table_name, row_count)`` per landed table, counted from
        the written table.
        """
        counts = []
        for table, df in sources.items():
            name = f"{layer}.{table}"
            self.replace(name, with_audit(normalize_types(df)))
            counts.append((table, self.table(name).count()))
        return self.spark.createDataFrame(counts, "table_name string, row_count bigint")
