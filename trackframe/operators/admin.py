"""Admin console and data-quality jobs over the stored tables.

Table names are resolved against the declared schemas, never formatted into
SQL text.  Loading checks keys and NOT NULL columns and quarantines the rows
that break them, because the source store enforces no foreign keys and the
files may carry copies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackframe import schemas
from trackframe.sources.tables import Tables


def list_tables(t: Tables) -> DataFrame:
    """Names of the stored tables, read through the session catalog.

    Each stored table is registered as a temporary view and ``SHOW TABLES``
    lists them.
    """
    spark = t.spark
    for name in schemas.STORED_TABLES:
        t.get(name).createOrReplaceTempView(name)
    shown = spark.sql("SHOW TABLES").filter(F.col("isTemporary"))
    return shown.filter(F.col("tableName").isin(*schemas.STORED_TABLES)).select(
        F.col("tableName").alias("table_name")
    )


def _type_name(dtype: T.DataType) -> str:
    return dtype.simpleString()


def describe_table(t: Tables, names=schemas.STORED_TABLES) -> DataFrame:
    """Column name, ordinal, declared type and primary-key flag of every stored table,
    taken from the schema of each table's scan."""
    rows = []
    for name in names:
        for i, field in enumerate(t.get(name).schema.fields, start=1):
            rows.append((name, field.name, i, _type_name(field.dataType), bool(field.metadata.get("primary_key"))))
    schema = "table_name string, column_name string, ordinal int, data_type string, is_primary boolean"
    return t.spark.createDataFrame(rows, schema)


def _as_text_map(df: DataFrame) -> F.Column:
    pairs = []
    for field in df.schema.fields:
        pairs += [F.lit(field.name), F.col(field.name).cast("string")]
    return F.create_map(*pairs)


def preview_table(t: Tables, name: str, n: int = 100) -> DataFrame:
    """The first ``n`` rows of a stored table in primary-key order, each as a map
    of column name to text.  The limit plans as a top-k over one scan."""
    keys = schemas.key_of(name)
    df = t.get(name)
    top = df.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)
    w = Window.orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    return top.select(F.row_number().over(w).cast("int").alias("row_number"), _as_text_map(df).alias("row"))


def table_overview(t: Tables, names=schemas.STORED_TABLES) -> DataFrame:
    """Row count of every stored table; an unreadable table reports its error."""
    found = []
    for name in names:
        # A corrupt part file shows only when it is read, so each count runs on its own.
        try:
            found.append((name, t.get(name).count(), None))
        except Exception as exc:
            found.append((name, None, f"{type(exc).__name__}: {exc}".splitlines()[0]))
    return t.spark.createDataFrame(found, "table_name string, row_count long, error string")


def _dangling(values: DataFrame, targets: DataFrame, relation: str, on=("v",)) -> DataFrame:
    """Counts of non-null values, those without a target, and distinct such values."""
    v = values.filter(F.col("v").isNotNull())
    hits = targets.select(*on).distinct().withColumn("_hit", F.lit(True))
    j = v.join(hits, list(on), "left")
    miss = F.col("_hit").isNull()
    return j.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(miss, F.lit(1))).alias("dangling"),
        F.countDistinct(F.when(miss, F.col("v"))).alias("distinct_dangling"),
    ).select(F.lit(relation).alias("relation"), "rows", "dangling", "distinct_dangling")


def catalog_integrity(t: Tables) -> DataFrame:
    """References that point at nothing, per relation (no foreign key is enforced)."""
    s, ar, al, aa = t.songs, t.artists, t.albums, t.album_artists
    pl, pt, pu, u = t.playlists, t.playlist_tracks, t.playlist_user, t.users

    def col(df, c):
        return df.select(F.col(c).alias("v"))

    parts = [
        _dangling(col(s, "artist_id"), col(ar, "id"), "songs.artist_id"),
        _dangling(col(s, "album_id"), col(al, "id"), "songs.album_id"),
        _dangling(col(aa, "album_id"), col(al, "id"), "album_artists.album_id"),
        _dangling(col(aa, "artist_id"), col(ar, "id"), "album_artists.artist_id"),
        _dangling(col(pt, "playlist_id"), col(pl, "id"), "playlist_tracks.playlist_id"),
        _dangling(col(pt, "track_id"), col(s, "track_id"), "playlist_tracks.track_id"),
        _dangling(col(pu, "user_id"), col(u, "id"), "playlist_user.user_id"),
    ]
    # playlist_user.playlist_id points at a playlist, an artist or an album by type.
    kind = (
        F.when(F.col("type") == "playlist", "playlist")
        .when(F.col("type") == "artist", "artist")
        .when(F.col("type").isin("single", "composite"), "album")
        .otherwise("none")
    )
    items = pu.select(F.col("playlist_id").alias("v"), kind.alias("k"))
    targets = (
        pl.select(F.col("id").alias("v"), F.lit("playlist").alias("k"))
        .unionByName(ar.select(F.col("id").alias("v"), F.lit("artist").alias("k")))
        .unionByName(al.select(F.col("id").alias("v"), F.lit("album").alias("k")))
        .distinct()
    )
    parts.append(_dangling(items, targets, "playlist_user.playlist_id", on=("v", "k")))
    return reduce(DataFrame.unionByName, parts)


def split_valid(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Split a stored table into clean rows and rejected rows with a reason.

    A row is rejected when a key or NOT NULL column is null, or when its key
    (for users also its email) occurs on more than one row; then every such
    row is rejected.
    """
    keys = list(schemas.key_of(name))
    required = keys + list(schemas.NOT_NULL.get(name, ()))
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    data = df.withColumn("_null", missing)
    dup_keys = data.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    flagged = data.join(dup_keys.select(*keys, F.lit(True).alias("_dupkey")), keys, "left")
    reason = F.when(F.col("_null"), "null_required").when(F.col("_dupkey").isNotNull(), "duplicate_key")
    for col in schemas.UNIQUE_COLUMNS.get(name, ()):
        dup = data.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_m")).filter("_m > 1")
        flagged = flagged.join(dup.select(col, F.lit(True).alias(f"_dup_{col}")), col, "left")
        reason = reason.when(F.col(f"_dup_{col}").isNotNull(), f"duplicate_{col}")
    flagged = flagged.withColumn("reason", reason)
    cols = [f.name for f in df.schema.fields]
    clean = flagged.filter(F.col("reason").isNull()).select(*cols)
    rejected = flagged.filter(F.col("reason").isNotNull()).select(F.lit(name).alias("table_name"), "reason", *cols)
    return clean, rejected


def load_tables(
    spark: SparkSession, source: Tables, out_dir: str, names, splitter
) -> DataFrame:
    """Write the clean rows of each table and its quarantine; report counts.

    Targets are replaced, not appended, so running twice on the same input
    gives the same tables and counts.
    """
    reports = []
    for name in names:
        clean, rejected = splitter(source.get(name), name)
        clean.write.mode("overwrite").parquet(f"{out_dir}/{name}.parquet")
        rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine/{name}.parquet")
        read = source.get(name).count()
        written = spark.read.parquet(f"{out_dir}/{name}.parquet").count()
        bad = spark.read.parquet(f"{out_dir}/quarantine/{name}.parquet").count()
        reports.append((name, read, written, bad))
    return spark.createDataFrame(reports, "table_name string, rows_read long, rows_written long, rows_rejected long")


def split_warehouse(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Warehouse rows missing user, track, time (or emotion) are rejected; nothing else."""
    required = ["user_id", "track_id", "recommended_at"] + (["emotion"] if name == "emotion_recommend" else [])
    bad = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    cols = df.columns
    clean = df.filter(~bad)
    rejected = df.filter(bad).select(F.lit(name).alias("table_name"), F.lit("null_required").alias("reason"), *cols)
    return clean, rejected


def dangling_rows(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Library links and playlist tracks, each with a ``reason`` if it points at nothing.

    ``no_item``: the library item or playlist is gone. ``no_member``: its user or track is.
    """

    def flagged(df: DataFrame, targets: DataFrame, on: list[str], flag: str) -> DataFrame:
        return df.join(targets.distinct().withColumn(flag, F.lit(True)), on, "left")

    kind = F.when(F.col("type") == "artist", "artist").when(F.col("type").isin("single", "composite"), "album").otherwise("playlist")
    items = [df.select(F.col("id").alias("playlist_id"), F.lit(k).alias("_kind")) for k, df in (("artist", t.artists), ("album", t.albums), ("playlist", t.playlists))]
    links = flagged(t.playlist_user.withColumn("_kind", kind), reduce(DataFrame.unionByName, items), ["playlist_id", "_kind"], "_item")
    links = flagged(links, t.users.select(F.col("id").alias("user_id")), ["user_id"], "_member")
    tracks = flagged(t.playlist_tracks, t.playlists.select(F.col("id").alias("playlist_id")), ["playlist_id"], "_item")
    tracks = flagged(tracks, t.songs.select("track_id"), ["track_id"], "_member")
    reason = F.when(F.col("_item").isNull(), "no_item").when(F.col("_member").isNull(), "no_member").alias("reason")
    return links.select(*t.playlist_user.columns, reason), tracks.select(*t.playlist_tracks.columns, reason)
