"""Scanning and writing the music tables.

A :class:`Tables` bundle lazily reads each table of a folder
(``<folder>/<name>.parquet``) with its declared schema, so every operator sees
fixed column types and Catalyst can prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackframe import schemas


# Keys asked for: a list, the first column of a DataFrame, or None for all.
Ids = DataFrame | Iterable[str] | None


def asked(df: DataFrame, column: str, ids: Ids) -> DataFrame:
    """Rows of ``df`` whose ``column`` is one of ``ids``; all rows if ``ids`` is None.

    A list of ids becomes a filter that Parquet scans apply. The first column of
    a DataFrame becomes a semi join, which broadcasts few ids and otherwise
    filters the scan at run time, so it belongs before any fold or join of ``df``.
    """
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        keys = ids.select(F.col(ids.columns[0]).alias("_asked"))
        return df.join(keys, F.col(column) == F.col("_asked"), "left_semi")
    return df.where(F.col(column).isin(list(ids)))


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, name: str, folder: str, fmt: str = "parquet") -> DataFrame:
    """Scan one table with its declared schema.

    Columns are selected and cast to the declared types, so a file written by
    another engine (for example with zone-aware timestamps) reads the same. A
    file without one of the columns is an error.
    """
    schema = schemas.schema_of(name)
    path = table_path(folder, name) if fmt == "parquet" else f"{folder.rstrip('/')}/{name}"
    raw = spark.read.format(fmt).load(path)
    missing = [name for name in schema.names if name not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        if raw.schema[field.name].dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name, metadata=field.metadata))
    return raw.select(*cols)


def write_table(df: DataFrame, name: str, folder: str, mode: str = "overwrite") -> str:
    """Persist a table as Parquet under ``folder`` and return its path.

    ``mode='ignore'`` creates a missing table and leaves an existing one alone;
    the default replaces it, which keeps re-runs idempotent.
    """
    path = table_path(folder, name)
    df.write.mode(mode).parquet(path)
    return path


class Tables:
    """The tables of one folder, read on first use with their declared schemas.

    ``overrides`` replaces individual tables with DataFrames (used for changed
    tables and for tests that build small inputs).
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, **overrides: DataFrame):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = dict(overrides)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            if self.folder is None:
                raise KeyError(f"table {name!r} was not supplied")
            self._cache[name] = read_table(self.spark, name, self.folder)
        return self._cache[name]

    def replace(self, **tables: DataFrame) -> "Tables":
        """A new bundle with some tables replaced."""
        merged = {**self._cache, **tables}
        return Tables(self.spark, self.folder, **merged)
