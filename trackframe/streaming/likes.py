"""Keep every user's liked state per track current from like and unlike events.

Per (user, track) the event with the greatest ``(ts, event_id)`` decides; the
streaming aggregate keeps that maximum as a struct, so an event arriving late
with an older ``ts`` changes nothing and a repeated delivery is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackframe.streaming.state import read_batches, read_event_stream, run_update_stream

DECIDER = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("action", T.StringType()),
    ]
)
UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("d", DECIDER),
    ]
)


def deciders(events: DataFrame) -> DataFrame:
    """Streaming (or batch) newest like/unlike per (user, track)."""
    rows = events.filter(
        F.col("action").isin("like", "unlike") & F.col("user_id").isNotNull() & F.col("track_id").isNotNull()
    )
    return rows.groupBy("user_id", "track_id").agg(F.max(F.struct("ts", "event_id", "action")).alias("d"))


def start(
    spark: SparkSession, events_path: str, target: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
):
    """Start the stream; returns the ``StreamingQuery``."""
    stream = read_event_stream(spark, events_path, max_files_per_trigger)
    return run_update_stream(deciders(stream), target, checkpoint, available_now)


def current(spark: SparkSession, target: str) -> DataFrame:
    """The liked-state table merged from all micro-batches written so far."""
    updates = read_batches(spark, target, UPDATES_SCHEMA)
    d = updates.groupBy("user_id", "track_id").agg(F.max("d").alias("d"))
    return d.select(
        "user_id",
        "track_id",
        (F.col("d.action") == "like").alias("is_liked"),
        F.col("d.event_id").alias("decided_by"),
        F.col("d.ts").alias("decided_at"),
    )
