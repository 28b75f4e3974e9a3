"""Sharding through fixed virtual slots.

Records hash into a fixed number of slots. Bytes are summed per slot, and a
small versioned map says which shard holds each slot. Rebalancing edits that
map and moves a few slots, so most records stay where they are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackframe.llm.tables import documents, written
from trackframe.session import path_exists, work_dir

N_SLOTS = 8192
MAP_SCHEMA = "version int, slot int, shard int, bytes long"


def record_slot(n_slots: int, *keys: Column | str) -> Column:
    """The slot of a record: a hash of its key columns, the same on every run."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_slots)).cast("int")


def slot_bytes(records: DataFrame, slot: str = "slot", size: str = "size") -> DataFrame:
    """Bytes per slot, one row for each slot that holds a record."""
    return records.groupBy(F.col(slot).alias("slot")).agg(F.sum(size).alias("bytes"))


def build_map(sizes: DataFrame, n_shards: int) -> list[tuple[int, int, int, int]]:
    """Version 1 of a slot map: largest slots first, each to the lightest shard.

    ``sizes`` has at most one row per slot, so what reaches the driver is
    bounded by the number of slots and not by the data.
    """
    loads = [(0, shard) for shard in range(n_shards)]
    slots = []
    for slot, size in sorted(((r.slot, r.bytes) for r in sizes.collect()), key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        heapq.heappush(loads, (load + size, shard))
        slots.append((1, slot, shard, size))
    return slots


def rebalance(slots: list[tuple[int, int, int, int]], sizes: DataFrame, n_shards: int, tolerance: float = 0.02):
    """The next version of a map after data or the number of shards changed.

    Slots keep their shard unless it is gone. Then the heaviest shard gives the
    lightest one its largest slot that fits, until both are within
    ``tolerance`` of the mean or no single move helps.
    """
    version = max((s[0] for s in slots), default=0) + 1
    size = {r.slot: r.bytes for r in sizes.collect()}
    held: dict[int, set[int]] = {shard: set() for shard in range(n_shards)}
    homeless = set(size)
    for _, slot, shard, _ in slots:
        if shard < n_shards and slot in size:
            held[shard].add(slot)
            homeless.discard(slot)
    load = {shard: sum(size[s] for s in own) for shard, own in held.items()}
    for slot in sorted(homeless, key=lambda s: (-size[s], s)):
        shard = min(load, key=lambda k: (load[k], k))
        held[shard].add(slot)
        load[shard] += size[slot]
    mean = sum(load.values()) / n_shards
    while True:
        high, low = max(load, key=lambda k: (load[k], -k)), min(load, key=lambda k: (load[k], k))
        gap = load[high] - load[low]
        movable = [s for s in held[high] if 0 < size[s] < gap]
        if gap <= 2 * tolerance * mean or not movable:
            break
        slot = min(movable, key=lambda s: (abs(gap / 2 - size[s]), s))
        held[high].remove(slot)
        held[low].add(slot)
        load[high] -= size[slot]
        load[low] += size[slot]
    return [(version, slot, shard, size[slot]) for shard, own in held.items() for slot in sorted(own)]


def save_map(spark: SparkSession, slots: list[tuple[int, int, int, int]], folder: str) -> str:
    """Store one version of a map; an existing version is never overwritten."""
    path = f"{folder.rstrip('/')}/version={slots[0][0] if slots else 0}"
    spark.createDataFrame(slots, MAP_SCHEMA).drop("version").coalesce(1).write.parquet(path)
    return path


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> list[tuple[int, int, int, int]]:
    """One stored version of a map, by default the latest."""
    stored = spark.read.schema(MAP_SCHEMA).parquet(folder)
    version = stored.agg(F.max("version")).first()[0] if version is None else version
    return [tuple(r) for r in stored.where(F.col("version") == version).select("version", "slot", "shard", "bytes").collect()]


def stored_map(sizes: DataFrame, n_shards: int, folder: str) -> list[tuple[int, int, int, int]]:
    """The map for slots of these sizes, as it stands in ``folder``.

    The first run stores version 1. A later one edits the latest version with
    :func:`rebalance` and stores the next, or keeps it if nothing changed.
    """
    spark = sizes.sparkSession
    latest = load_map(spark, folder) if path_exists(spark, folder) else []
    slots = rebalance(latest, sizes, n_shards) if latest else build_map(sizes, n_shards)
    if sorted(s[1:] for s in slots) != sorted(s[1:] for s in latest):
        save_map(spark, slots, folder)
        latest = load_map(spark, folder)
    return latest


def place(records: DataFrame, slots: list[tuple[int, int, int, int]], order: list[str]) -> DataFrame:
    """Add ``shard`` and ``position`` (gapless from 0 in each shard) to slotted records.

    Records are numbered inside their slot and shifted by the records of the
    shard's earlier slots, so no task ever sorts a whole shard.
    """
    spark = records.sparkSession
    slot_map = spark.createDataFrame(slots, MAP_SCHEMA).select("slot", "shard")
    earlier = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    counts = records.groupBy("slot").agg(F.count("*").alias("n")).join(slot_map, "slot")
    offsets = counts.select("slot", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    numbered = records.withColumn("nth", F.row_number().over(Window.partitionBy("slot").orderBy(*order)) - 1)
    # One row per slot: bounded by the number of slots.
    return numbered.join(F.broadcast(offsets), "slot").withColumn("position", F.col("offset") + F.col("nth")).drop("offset", "nth")


def shard_documents(docs: DataFrame, n_shards: int = 24, n_slots: int = N_SLOTS, map_folder: str | None = None) -> DataFrame:
    """Spread documents over shards of nearly equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``virtual_slot``, ``shard`` and ``position``. A null text counts as empty.
    Records hash by id and text, so rows with a repeated or null id but other
    texts spread too. Rows equal in both share a slot. Other columns are ignored.
    An empty table gives an empty result.

    Slots are placed by the latest map in ``map_folder``, once that is brought up to
    date (see :func:`stored_map`); by default by a new one in the shared working folder.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    records = written(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
        ).withColumn("slot", record_slot(n_slots, "doc_id", "text_crc32")),
        "shard-records",
    )
    folder = map_folder or work_dir(docs.sparkSession, "llm", "slot-map", fresh=True)
    slots = stored_map(slot_bytes(records), n_shards, folder)
    return place(records, slots, ["doc_id", "text_crc32"]).withColumnRenamed("slot", "virtual_slot")


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, with each one's place in its shard."""
    return shard_documents(documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )
