"""Track cards: one display row per track folded from its credit rows.

A track with three credited artists is three ``songs`` rows.  A *card* folds
them into one row whose ``artist_id`` and ``artist`` list the distinct ids and
names, each sorted on its own in code-point order and joined with ``, `` (so
positions need not pair).  The single-valued fields come from the credit with
the greatest artist name (nulls lowest), then the greatest artist id.

Cards are folded *before* they are joined to large fact tables such as
``playlist_tracks``: the fold is a partial/final hash aggregate on
``track_id`` and the later join then carries one row per track instead of one
per credit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackframe.functions.columns import format_duration
from trackframe.sources.tables import Ids, Tables, asked

CARD_COLUMNS = ("id", "title", "artist_id", "artist", "album_id", "album", "duration", "cover_url")


def joined_credits(t: Tables, songs: DataFrame | None = None) -> DataFrame:
    """Credit rows that join both an artist and an album.

    Columns: track_id, track_name, artist_id, artist_name, album_id, album_name,
    duration_ms, track_image_url.
    """
    songs = t.songs if songs is None else songs
    credits = songs.select("track_id", "track_name", "artist_id", "album_id", "duration_ms", "track_image_url")
    artists = t.artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist_name"))
    albums = t.albums.select(F.col("id").alias("album_id"), F.col("name").alias("album_name"))
    return credits.join(artists, "artist_id").join(albums, "album_id")


def _sorted_joined(col) -> F.Column:
    return F.array_join(F.array_sort(F.collect_set(col)), ", ")


def track_cards(credits: DataFrame, keys: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Fold joined credit rows into one card per ``(*keys, track_id)``.

    ``credits`` is the output of :func:`joined_credits` (possibly filtered or
    limited, and possibly carrying ``keys``).
    """
    keys = list(keys)
    pick = F.max_by(
        F.struct(
            F.col("track_name").alias("title"),
            F.col("album_id"),
            F.col("album_name").alias("album"),
            F.col("duration_ms"),
            F.col("track_image_url").alias("cover_url"),
        ),
        # Greatest artist name (nulls lowest), then greatest artist id.
        F.struct(F.col("artist_name").isNotNull(), F.coalesce(F.col("artist_name"), F.lit("")), F.col("artist_id")),
    )
    folded = credits.groupBy(*keys, "track_id").agg(
        _sorted_joined(F.col("artist_id")).alias("artist_id"),
        _sorted_joined(F.col("artist_name")).alias("artist"),
        pick.alias("p"),
    )
    return folded.select(
        *keys,
        F.col("track_id").alias("id"),
        F.col("p.title").alias("title"),
        "artist_id",
        "artist",
        F.col("p.album_id").alias("album_id"),
        F.col("p.album").alias("album"),
        format_duration(F.col("p.duration_ms")).alias("duration"),
        F.col("p.cover_url").alias("cover_url"),
    )


def catalog_cards(t: Tables, ids: Ids = None) -> DataFrame:
    """The card of every track (or of the tracks ``ids``) that has at least one joinable credit."""
    return track_cards(joined_credits(t, asked(t.songs, "track_id", ids)))


def single_artist_cards(t: Tables, ids: Ids = None) -> DataFrame:
    """One-credit card per track (or for the tracks ``ids``): the joinable credit with the smallest artist id.

    This is what a per-id lookup shows when it reads one credit row; it backs
    recommendation and related-track lists.
    """
    pick = F.min_by(
        F.struct(
            F.col("artist_id"),
            F.col("track_name").alias("title"),
            F.col("artist_name").alias("artist"),
            F.col("album_id"),
            F.col("album_name").alias("album"),
            F.col("duration_ms"),
            F.col("track_image_url").alias("cover_url"),
        ),
        F.col("artist_id"),
    )
    folded = joined_credits(t, asked(t.songs, "track_id", ids)).groupBy("track_id").agg(pick.alias("p"))
    return folded.select(
        F.col("track_id").alias("id"),
        F.col("p.title").alias("title"),
        F.col("p.artist_id").alias("artist_id"),
        F.col("p.artist").alias("artist"),
        F.col("p.album_id").alias("album_id"),
        F.col("p.album").alias("album"),
        format_duration(F.col("p.duration_ms")).alias("duration"),
        F.col("p.cover_url").alias("cover_url"),
    )
