"""Catalog reads for every key at once: playlists, albums and artists as track cards.

Each function answers what a catalog page shows for *one* id, but for all ids
in one plan.  The per-id ``WHERE id = :id`` becomes a join or a window
partition key.  ``ids`` (a list, or a DataFrame whose first column holds them)
asks for some playlists, albums or artists only; their rows are the same as in
the whole result, and only their tracks are read and folded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackframe.functions.columns import iso_timestamp
from trackframe.operators.cards import CARD_COLUMNS, catalog_cards, joined_credits, track_cards
from trackframe.sources.tables import Ids, Tables, asked

# An artist's tracks are numbered in bands of ids that share this many first characters.
BAND_CHARS = 2


def playlist_songs(t: Tables, cards: DataFrame | None = None, ids: Ids = None) -> DataFrame:
    """Track cards of every playlist held by at least one user, with ISO ``date_added``
    and a ``position`` ordered by date added (nulls last), then track id.

    The holder test is a semi join, so a playlist with several holders is not
    multiplied; cards are folded per track before the join.
    """
    holders = asked(t.playlist_user, "playlist_id", ids)
    held = asked(t.playlist_tracks, "playlist_id", ids).join(holders.select("playlist_id"), "playlist_id", "left_semi")
    cards = catalog_cards(t, None if ids is None else held.select("track_id")) if cards is None else cards
    rows = held.join(cards, held.track_id == cards.id).select(
        "playlist_id", *CARD_COLUMNS, F.col("date_added").alias("_added")
    )
    w = Window.partitionBy("playlist_id").orderBy(F.col("_added").asc_nulls_last(), F.col("id"))
    return rows.select(
        "playlist_id",
        *CARD_COLUMNS,
        iso_timestamp(F.col("_added")).alias("date_added"),
        F.row_number().over(w).alias("position"),
    )


def album_songs(t: Tables, ids: Ids = None) -> DataFrame:
    """Track cards of every album from that album's credits only, numbered by track id."""
    credits = joined_credits(t, asked(t.songs, "album_id", ids)).withColumn("album_key", F.col("album_id"))
    cards = track_cards(credits, keys=("album_key",))
    w = Window.partitionBy("album_key").orderBy("id")
    return cards.select(
        "album_key",
        *CARD_COLUMNS,
        F.lit(None).cast("string").alias("date_added"),
        F.row_number().over(w).alias("position"),
    )


def _numbered(rows: DataFrame, key: str) -> DataFrame:
    """Add ``position``: the place of each track id within its key, from 1.

    Tracks are numbered among those whose ids begin alike, then shifted by the
    number of tracks in earlier bands, so a key with very many tracks spreads
    over many tasks.
    """
    banded = rows.withColumn("_band", F.substring("id", 1, BAND_CHARS))
    bands = banded.groupBy(F.col(key).alias("_k"), F.col("_band").alias("_b")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bands.select("_k", "_b", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(key, "_band").orderBy("id"))
    joined = banded.withColumn("_within", within).join(
        offsets, F.col(key).eqNullSafe(F.col("_k")) & (F.col("_band") == F.col("_b"))
    )
    return joined.select(*rows.columns, (F.col("_before") + F.col("_within")).cast("int").alias("position"))


def artist_songs(t: Tables, cards: DataFrame | None = None, ids: Ids = None) -> DataFrame:
    """For every credited artist id, the full cards (all co-artists) of its tracks.

    The ``(artist_id, track_id)`` pairs come straight from ``songs`` and join the
    per-track cards on ``track_id``, so a heavily credited artist does not skew
    the card fold.
    """
    pairs = asked(t.songs, "artist_id", ids).select(F.col("artist_id").alias("for_artist_id"), "track_id").distinct()
    cards = catalog_cards(t, None if ids is None else pairs.select("track_id")) if cards is None else cards
    rows = pairs.join(cards, pairs.track_id == cards.id).select("for_artist_id", *CARD_COLUMNS)
    return _numbered(rows, "for_artist_id")


def _album_artist_rows(t: Tables, ids: Ids = None) -> DataFrame:
    artists = t.artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist_name"))
    return asked(t.album_artists, "album_id", ids).join(artists, "artist_id")


def album_info(t: Tables, ids: Ids = None) -> DataFrame:
    """Album card of every album with a joinable artist; names and ids are aligned,
    ordered by name (nulls last) then id, without de-duplication."""
    rows = _album_artist_rows(t, ids).groupBy("album_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("artist_name").isNull().alias("n"),
                    F.coalesce(F.col("artist_name"), F.lit("")).alias("name"),
                    F.col("artist_id").alias("id"),
                )
            )
        ).alias("a")
    )
    albums = asked(t.albums, "id", ids)
    return albums.join(rows, albums.id == rows.album_id).select(
        albums.id,
        albums.name,
        albums.image_url.alias("cover_image_url"),
        albums.release_date,
        F.array_join(F.transform("a", lambda x: x["name"]), ", ").alias("artist_name"),
        F.array_join(F.transform("a", lambda x: x["id"]), ", ").alias("artist_id"),
    )


def artist_info(t: Tables, ids: Ids = None) -> DataFrame:
    """Artist card of every artist; ``image_url`` is shown as ``profile_image_url``."""
    return asked(t.artists, "id", ids).select("id", "name", F.col("image_url").alias("profile_image_url"))


def album_kind(t: Tables, ids: Ids = None) -> DataFrame:
    """``composite`` for albums with more than one joined artist row, else ``single``."""
    counts = (
        _album_artist_rows(t, ids)
        .join(asked(t.albums, "id", ids).select(F.col("id").alias("album_id")), "album_id", "left_semi")
        .groupBy("album_id")
        .agg(F.count(F.lit(1)).alias("artist_count"))
    )
    return counts.withColumn("kind", F.when(F.col("artist_count") > 1, "composite").otherwise("single"))


def song_counts(t: Tables) -> DataFrame:
    """Number of cards per playlist (0 when empty), album and artist.

    A card is one track with at least one joinable credit, so each count is
    the number of distinct such tracks per key.  The counts come from key
    columns alone: no card is folded, and each count is a partial/final
    aggregate over distinct (key, track) pairs.
    """
    credits = joined_credits(t).select("track_id", "album_id")
    shown = credits.select("track_id").distinct()
    held = t.playlist_tracks.join(t.playlist_user.select("playlist_id").distinct(), "playlist_id", "left_semi")
    per_playlist = (
        held.join(shown, "track_id", "left_semi")
        .select("playlist_id", "track_id")
        .distinct()
        .groupBy("playlist_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    playlists = t.playlists.select(F.col("id").alias("playlist_id"))
    p = playlists.join(per_playlist, "playlist_id", "left").select(
        F.lit("playlist").alias("kind"),
        F.col("playlist_id").alias("parent_id"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )
    a = credits.distinct().groupBy("album_id").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("album").alias("kind"), F.col("album_id").alias("parent_id"), "n"
    )
    credited = t.songs.select("artist_id", "track_id").distinct().join(shown, "track_id", "left_semi")
    r = credited.groupBy("artist_id").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("artist").alias("kind"), F.col("artist_id").alias("parent_id"), "n"
    )
    return p.unionByName(a).unionByName(r)


def playlist_info(t: Tables, ids: Ids = None) -> DataFrame:
    """Header of every playlist held by an existing user, from its earliest holder
    (created_at, nulls last, then smallest user id)."""
    users = t.users.select(F.col("id").alias("user_id"), F.col("username"))
    links = asked(t.playlist_user, "playlist_id", ids).join(users, "user_id")
    first = links.groupBy("playlist_id").agg(
        F.min_by(
            F.struct("username", "type", "created_at", "last_played"),
            F.struct(F.col("created_at").isNull(), F.col("created_at"), F.col("user_id")),
        ).alias("h")
    )
    p = asked(t.playlists, "id", ids)
    return p.join(first, p.id == first.playlist_id).select(
        p.id,
        p.name,
        F.col("h.username").alias("owner_name"),
        F.col("h.type").alias("type"),
        p.cover_image_url,
        p.description,
        F.col("h.created_at").alias("created_at"),
        F.col("h.last_played").alias("last_played"),
    )


def split_credits(cards: DataFrame) -> DataFrame:
    """Split packed artist names and ids on ``, `` and pair them by position."""
    ids = F.split(F.col("artist_id"), ", ", -1)
    names = F.split(F.col("artist"), ", ", -1)
    return (
        cards.select(F.col("id").alias("track_id"), ids.alias("_ids"), names.alias("_names"))
        .select(
            "track_id",
            "_ids",
            "_names",
            F.explode(F.sequence(F.lit(0), F.greatest(F.size("_ids"), F.size("_names")) - 1)).alias("pos"),
        )
        .select(
            "track_id",
            F.col("pos").cast("int").alias("pos"),
            F.get(F.col("_ids"), F.col("pos")).alias("artist_id_part"),
            F.get(F.col("_names"), F.col("pos")).alias("artist_part"),
        )
    )


def up_next(numbered: DataFrame, keys=("playlist_id",), n: int = 10) -> DataFrame:
    """For every position of every list, the ids of the next ``n`` entries in order."""
    w = Window.partitionBy(*keys).orderBy("position").rowsBetween(1, n)
    return numbered.select(*keys, "id", "position", F.collect_list("id").over(w).alias("up_next"))


def track_dataset(t: Tables) -> DataFrame:
    """The denormalised 20-column dataset: ``songs`` left-joined to artists and albums,
    one row per credit row."""
    s = t.songs
    artists = t.artists.select(F.col("id").alias("_aid"), F.col("name").alias("artists"))
    albums = t.albums.select(F.col("id").alias("_alid"), F.col("name").alias("album_name"))
    j = s.join(artists, s.artist_id == artists._aid, "left").join(albums, s.album_id == albums._alid, "left")
    return j.select(
        "track_id", "track_name", "artists", "album_name", "duration_ms", "popularity", "explicit",
        "danceability", "energy", "key", "loudness", "mode", "speechiness", "acousticness",
        "instrumentalness", "liveness", "valence", "tempo", "time_signature", "track_genre",
    )


def number_tracks(t: Tables) -> DataFrame:
    """The place of every track in every playlist, album and artist list, from 1."""
    cards = catalog_cards(t)
    lists = (
        ("playlist", playlist_songs(t, cards), "playlist_id"),
        ("album", album_songs(t), "album_key"),
        ("artist", artist_songs(t, cards), "for_artist_id"),
    )
    parts = [df.select(F.lit(kind).alias("kind"), F.col(parent).alias("parent_id"), "id", "position") for kind, df, parent in lists]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
