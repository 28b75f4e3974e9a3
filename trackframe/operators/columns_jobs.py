"""Column functions applied over whole tables (display durations, ISO times, keys)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackframe.functions import columns as C
from trackframe.sources.tables import Tables


def format_durations(t: Tables) -> DataFrame:
    """``m:ss`` of every credit row's duration."""
    return t.songs.select("track_id", "artist_id", "duration_ms", C.format_duration(F.col("duration_ms")).alias("duration"))


def iso_timestamps(t: Tables) -> DataFrame:
    """ISO text of every playlist track's added time."""
    return t.playlist_tracks.select("playlist_id", "track_id", C.iso_timestamp(F.col("date_added")).alias("date_added_iso"))


def track_titles(t: Tables) -> DataFrame:
    """One title per distinct track id (the smallest non-null title among its credits)."""
    return t.songs.groupBy("track_id").agg(F.min("track_name").alias("track_name"))


def media_keys(t: Tables, prefix: str = "tracks") -> DataFrame:
    """Object key of every track's audio and how many tracks share that key."""
    keyed = track_titles(t).select("track_id", C.media_key(F.col("track_name"), prefix).alias("media_key"))
    shared = keyed.filter(F.col("media_key").isNotNull()).groupBy("media_key").agg(
        F.count(F.lit(1)).alias("shared_by")
    )
    return keyed.join(shared, "media_key", "left").select("track_id", "media_key", "shared_by")


def safe_filenames(t: Tables) -> DataFrame:
    """Safe staging file name of every track title."""
    return track_titles(t).select("track_id", C.safe_filename(F.col("track_name")).alias("filename"))


def date_labels(t: Tables) -> DataFrame:
    """Short English label of when each library item was added."""
    return t.playlist_user.select("playlist_id", "user_id", C.date_label(F.col("created_at")).alias("label"))
