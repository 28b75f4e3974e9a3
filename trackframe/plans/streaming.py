"""Streaming jobs run to completion over a folder's event log (available-now trigger).

State, checkpoints and sink folders live under the configured checkpoint folder,
keyed by the input folder, so a run in a new session resumes from the checkpoint
instead of starting over. Once a log file that was read has changed or gone, the state is built anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackframe.session import resume_dir
from trackframe.sources.tables import Tables, table_path, write_table
from trackframe.streaming import last_played, likes
from trackframe.streaming.state import generation_dir


def stream_last_played(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream play events into last-played times; writes the upserted playlist_user table."""
    base = out_dir or resume_dir(spark, "stream_last_played", data_dir)
    log = table_path(data_dir, "app_events")
    base = generation_dir(spark, base, log)
    links = Tables(spark, data_dir).playlist_user
    last_played.start(spark, log, f"{base}/updates", f"{base}/checkpoint").awaitTermination()
    write_table(last_played.upserted_links(spark, links, f"{base}/updates"), "playlist_user", base)
    return last_played.current(spark, links, f"{base}/updates")


def stream_likes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream like and unlike events into the liked-state table."""
    base = out_dir or resume_dir(spark, "stream_likes", data_dir)
    log = table_path(data_dir, "app_events")
    base = generation_dir(spark, base, log)
    likes.start(spark, log, f"{base}/updates", f"{base}/checkpoint").awaitTermination()
    likes.current(spark, f"{base}/updates").write.mode("overwrite").parquet(f"{base}/liked_state.parquet")
    return spark.read.parquet(f"{base}/liked_state.parquet")
