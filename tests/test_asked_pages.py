"""Pages of chosen users, playlists, albums and artists equal the same rows of the whole result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from trackframe.operators import catalog, library, pages
from trackframe.sources.tables import Tables


def test_only_asked_tracks_are_folded(spark, small_dir):
    t = Tables(spark, small_dir)
    some = t.playlist_tracks.limit(1).select("playlist_id")
    plan = catalog.playlist_songs(t, ids=some)._jdf.queryExecution().optimizedPlan().toString()
    fold = plan[plan.index("max_by") :]
    assert fold.count("LeftSemi") >= 2  # the scan of credits is cut to the playlists' tracks below the fold


def test_requested_pages(spark, small_dir):
    """A request's rows are those of the whole result, whatever else is asked."""
    t = Tables(spark, small_dir)
    everything = t.app_events.select(F.lit("related").alias("kind"), F.col("track_id").alias("asked_id")).union(
        t.songs.select(F.lit("album"), "album_id")).union(pages.recent_requests(t.app_events, days=60))
    whole = pages.answer_page_requests(t, everything).checkpoint()
    assert {r.kind for r in whole.select("kind").distinct().collect()} == set(pages.PAGES)
    first = {r.kind: r.asked_id for r in whole.groupBy("kind").agg(F.min("asked_id").alias("asked_id")).collect()}
    alone = [(kind, i) for kind, i in first.items()] * 2 + [("library", None), ("unknown", "x")]
    some = pages.answer_page_requests(t, spark.createDataFrame(alone, "kind string, asked_id string"))
    want = whole.where(F.struct("kind", "asked_id").isin([F.struct(F.lit(k), F.lit(i)) for k, i in first.items()]))
    assert spark_rows(some) == spark_rows(want)
