"""Answers to a batch of page requests: the asked pages only, each as if asked alone.

A request names a kind of page and the id it is about. The ids of each kind go
to the operator that builds such pages for every id, which then reads and folds only what
those pages show.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackframe.operators import catalog, library, recommend, similarity
from trackframe.session import checkpoint_dir
from trackframe.sources.tables import Tables

# The pages that an event's ids open.
OPENED_BY = {
    "user_id": ("library", "liked", "recommended"),
    "item_id": ("playlist", "album", "artist"),
    "track_id": ("related",),
}

# For each kind of page: its operator, the column holding the asked id, and what the id, position and title are.
PAGES: dict[str, tuple[Callable, str, str, str | None, str | None]] = {
    "library": (library.user_library, "user_id", "id", None, "name"),
    "liked": (library.liked_tracks, "user_id", "id", None, "title"),
    "recommended": (recommend.hydrate_tracks, "user_id", "id", "position", "title"),
    "playlist": (catalog.playlist_songs, "playlist_id", "id", "position", "title"),
    "album": (catalog.album_songs, "album_key", "id", "position", "title"),
    "artist": (catalog.artist_songs, "for_artist_id", "id", "position", "title"),
    "related": (similarity.nearest_tracks, "seed_id", "neighbor_id", "rank", None),
}


def recent_requests(events: DataFrame, days: int = 7) -> DataFrame:
    """Pages of the users, items and tracks in the last ``days`` of the event log, as ``kind`` and ``asked_id``."""
    since = events.select(F.max("ts") - F.make_dt_interval(F.lit(days))).scalar()
    opened = [F.struct(F.lit(kind).alias("kind"), F.col(column).alias("asked_id")) for column, kinds in OPENED_BY.items() for kind in kinds]
    return events.where(F.col("ts") > since).select(F.explode(F.array(*opened)).alias("r")).select("r.*")


def answer_page_requests(t: Tables, requests: DataFrame | None = None) -> DataFrame:
    """The rows of every requested page: ``kind``, ``asked_id``, ``id``, ``position`` and ``title``.

    ``requests`` holds ``kind`` and ``asked_id``, by default those of
    :func:`recent_requests`. Repeated requests count once, null ids and unknown
    kinds not at all, and a page without rows gives none.
    """
    checkpoint_dir(t.spark)
    requests = recent_requests(t.app_events) if requests is None else requests
    requests = requests.select("kind", "asked_id").where(F.col("asked_id").isNotNull()).distinct().checkpoint()
    answers = []
    for kind, (build, key, shown, position, title) in PAGES.items():
        page = build(t, ids=requests.where(F.col("kind") == kind).select("asked_id"))
        answers.append(page.select(
            F.lit(kind).alias("kind"),
            F.col(key).alias("asked_id"),
            F.col(shown).alias("id"),
            (F.col(position) if position else F.lit(None)).cast("int").alias("position"),
            (F.col(title) if title else F.lit(None)).cast("string").alias("title"),
        ))
    found = answers[0]
    for more in answers[1:]:
        found = found.unionByName(more)
    return found
