"""CSV exports whose columns nobody has declared.

A column's type is the narrowest that fits all its values, not a sample of
them.  One aggregation per file decides it for all columns at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.sources.files import CSV_OPTIONS

WHOLE = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _fits(value: Column) -> dict[str, Column]:
    """Whether a value is one of each type, narrowest first."""
    return {
        "bigint": value.rlike(WHOLE) & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(DECIMAL),
        "boolean": F.lower(value).isin("true", "false"),
    }


def read_text_columns(spark: SparkSession, path: str) -> DataFrame:
    """All columns of a headered CSV file or folder as text; empty fields and NaN are NULL."""
    raw = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)
    return raw.select(*[F.nullif(F.col(f"`{c}`"), F.lit("NaN")).alias(c) for c in raw.columns])


def column_types(text: DataFrame) -> list[tuple[str, int, str, int]]:
    """Name, position from 1, type and number of values of each column.

    A column that fits no type, or has no values, is ``string``.
    """
    checks = []
    for i, name in enumerate(text.columns):
        value = F.col(f"`{name}`")
        checks.append(F.count(value).alias(f"{i}"))
        checks += [F.coalesce(F.bool_and(F.when(value.isNotNull(), fits)), F.lit(False)).alias(f"{i} {kind}")
                   for kind, fits in _fits(value).items()]
    found = text.agg(*checks).first()
    kinds = _fits(F.lit(""))
    return [(name, i + 1, next((k for k in kinds if found[f"{i} {k}"]), "string"), found[f"{i}"])
            for i, name in enumerate(text.columns)]


def typed(text: DataFrame, types: list[tuple[str, int, str, int]]) -> DataFrame:
    """The text columns cast to the types found."""
    return text.select(*[F.col(f"`{name}`").cast(kind).alias(name) for name, _, kind, _ in types])
