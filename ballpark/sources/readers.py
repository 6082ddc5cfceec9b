"""Typed readers.

Each table is read from Parquet (or headed CSV) and projected onto its
declared schema by column name: present columns are cast, absent ones become
typed nulls. The projection sits directly over the scan, so Catalyst still
prunes unread columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballpark.sources.schemas import SCHEMAS


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name (case-insensitive
    fallback), casting each; absent columns become typed nulls. Extra columns
    are dropped."""
    exact = set(df.columns)
    lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = f.name if f.name in exact else lower.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif df.schema[src].dataType == f.dataType:
            cols.append(F.col(f"`{src}`").alias(f.name))
        else:
            cols.append(F.col(f"`{src}`").try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_typed(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str | None = None) -> DataFrame:
    """Read one table and bind it to ``schema`` by name. ``fmt`` defaults to
    the path's extension (csv or parquet)."""
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    reader = spark.read.format(fmt)
    if fmt == "csv":
        # Headed text, every field read as text, then cast by name; the text
        # "NA" stays a value, an empty field is null.
        reader = reader.option("header", "true").option("inferSchema", "false")
    return conform(reader.load(path), schema)


def read_optional(spark: SparkSession, path: str, schema: T.StructType,
                  fmt: str | None = None) -> DataFrame | None:
    """Like read_typed, but None when the path does not exist."""
    try:
        df = read_typed(spark, path, schema, fmt)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return None
        raise
    return df


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


@dataclass
class Tables:
    """Lazily read, typed input tables of one data folder (``name.parquet``
    per table). Reads are plain DataFrames, so each use is planned anew and
    columns a job does not touch are never read."""

    spark: SparkSession
    data_dir: str
    _cache: dict = field(default_factory=dict)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_typed(self.spark, table_path(self.data_dir, name),
                                           SCHEMAS[name])
        return self._cache[name]

    def optional(self, name: str) -> DataFrame | None:
        if name not in self._cache:
            self._cache[name] = read_optional(self.spark, table_path(self.data_dir, name),
                                              SCHEMAS[name])
        return self._cache[name]

    def or_empty(self, name: str) -> DataFrame:
        """The table, or one without rows if its file is missing."""
        table = self.optional(name)
        return self.spark.createDataFrame([], SCHEMAS[name]) if table is None else table

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.get(name)
