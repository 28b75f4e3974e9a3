"""Admin, loading and export jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackframe import schemas
from trackframe.operators import admin
from trackframe.operators.catalog import track_dataset
from trackframe.session import work_dir
from trackframe.sources.dataset_csv import check_dataset_csv, read_dataset_csv, write_dataset_csv
from trackframe.sources.tables import Tables, write_table


def list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the stored tables."""
    return admin.list_tables(Tables(spark, data_dir))


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, types and key flags of every stored table."""
    return admin.describe_table(Tables(spark, data_dir))


def preview_table(spark: SparkSession, data_dir: str, name: str = "songs", n: int = 100) -> DataFrame:
    """The first rows of a stored table in key order (default ``songs``)."""
    return admin.preview_table(Tables(spark, data_dir), name, n)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every stored table."""
    return admin.table_overview(Tables(spark, data_dir))


def catalog_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dangling references per relation."""
    return admin.catalog_integrity(Tables(spark, data_dir))


def load_stored_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load, check and write the eight stored tables with a quarantine."""
    out = out_dir or work_dir(spark, "load_stored_tables", fresh=True)
    return admin.load_tables(spark, Tables(spark, data_dir), out, schemas.STORED_TABLES, admin.split_valid)


def load_warehouse_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load, check and write the recommendation warehouse tables."""
    out = out_dir or work_dir(spark, "load_warehouse_tables", fresh=True)
    return admin.load_tables(
        spark, Tables(spark, data_dir), out, ("recommend", "emotion_recommend"), admin.split_warehouse
    )


def track_dataset_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the track dataset as CSV and report the rows written."""
    out = out_dir or work_dir(spark, "track_dataset_export", fresh=True)
    n = write_dataset_csv(track_dataset(Tables(spark, data_dir)), f"{out}/dataset_csv")
    return spark.createDataFrame([(n,)], "rows_written long")


def dataset_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the dataset CSV, then read it back with the declared schema."""
    out = out_dir or work_dir(spark, "dataset_csv_roundtrip", fresh=True)
    write_dataset_csv(track_dataset(Tables(spark, data_dir)), f"{out}/dataset_csv")
    return read_dataset_csv(spark, f"{out}/dataset_csv")


def load_dataset_csv(spark: SparkSession, csv_path: str, out_dir: str | None = None) -> DataFrame:
    """Load a dataset CSV that may hold broken records: each record's first two values and its status.

    Writes the good records with their declared types as ``dataset.parquet``, and
    the others with their text and status as ``quarantine.parquet``.
    """
    out = out_dir or work_dir(spark, "load_dataset_csv", fresh=True)
    check_dataset_csv(spark, csv_path).write.parquet(f"{out}/records.parquet")
    records = spark.read.parquet(f"{out}/records.parquet")
    good = records.where("status = 'ok'").select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.DATASET])
    good.write.parquet(f"{out}/dataset.parquet")
    records.where("status <> 'ok'").select("record", "status").write.parquet(f"{out}/quarantine.parquet")
    return records.select("track_id", "track_name", "status")


def purge_dangling_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the library tables without rows that point at nothing; returns the removed rows."""
    out = out_dir or work_dir(spark, "purge_dangling_rows", fresh=True)
    removed = []
    for name, member, rows in zip(("playlist_user", "playlist_tracks"), ("user_id", "track_id"), admin.dangling_rows(Tables(spark, data_dir)), strict=True):
        rows.write.parquet(f"{out}/checked/{name}.parquet")
        rows = spark.read.schema(rows.schema).parquet(f"{out}/checked/{name}.parquet")
        write_table(rows.where("reason is null").drop("reason"), name, out)
        removed.append(rows.where("reason is not null").select(F.lit(name).alias("table_name"), "playlist_id", F.col(member).alias("member_id"), "reason"))
    return removed[0].unionByName(removed[1])
