"""Keep ``playlist_user.last_played`` current from the stream of play events.

The newest play instant per (user, item) is a streaming ``max`` whose state holds
one row per played item.  Plays of items outside the player's library are
dropped when the state is merged with the links, so those of an item that is saved
later count from then on.  A late or repeated play cannot move the value back
because the merge takes the maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackframe.functions.columns import bangkok_time
from trackframe.streaming.state import read_batches, read_event_stream, run_update_stream

UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("playlist_id", T.StringType()),
        T.StructField("newest_play", T.TimestampType()),
    ]
)


def newest_plays(events: DataFrame) -> DataFrame:
    """Streaming (or batch) newest play instant per (user, item)."""
    plays = events.filter((F.col("action") == "play") & F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    return plays.groupBy("user_id", F.col("item_id").alias("playlist_id")).agg(F.max("ts").alias("newest_play"))


def start(
    spark: SparkSession, events_path: str, target: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
):
    """Start the stream; returns the ``StreamingQuery``."""
    stream = read_event_stream(spark, events_path, max_files_per_trigger)
    return run_update_stream(newest_plays(stream), target, checkpoint, available_now)


def current(spark: SparkSession, links: DataFrame, target: str) -> DataFrame:
    """Links with at least one play and their merged ``last_played``."""
    updates = read_batches(spark, target, UPDATES_SCHEMA)
    newest = updates.groupBy("user_id", "playlist_id").agg(F.max("newest_play").alias("_n"))
    return links.join(newest, ["user_id", "playlist_id"]).select(
        "playlist_id", "user_id", F.greatest(F.col("last_played"), bangkok_time(F.col("_n"))).alias("last_played")
    )


def upserted_links(spark: SparkSession, links: DataFrame, target: str) -> DataFrame:
    """The whole ``playlist_user`` table with the streamed ``last_played`` applied."""
    cur = current(spark, links, target).withColumnRenamed("last_played", "_lp")
    return links.join(cur, ["playlist_id", "user_id"], "left").select(
        "playlist_id", "user_id", "type", "created_at", F.coalesce(F.col("_lp"), F.col("last_played")).alias("last_played")
    )
