"""Listener libraries for every user at once: items, likes, flags and users.

``playlist_user.playlist_id`` is polymorphic: an artist id for type
``artist``, an album id for ``single`` and ``composite``, otherwise a
playlist id.  Owning a playlist means holding it with type ``playlist``.  A
like is a track in a playlist named exactly ``Liked Songs``.  Where a function
takes ``ids``, they are the users asked for: a list, or a DataFrame's first column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackframe.functions.columns import iso_timestamp, parse_roles
from trackframe.operators.cards import CARD_COLUMNS, catalog_cards
from trackframe.operators.catalog import album_info, playlist_songs
from trackframe.operators.events import requests
from trackframe.schemas import DEFAULT_COVER, LIKED_SONGS
from trackframe.sources.tables import Ids, Tables, asked

ALBUM_TYPES = ("single", "composite")
LIBRARY_COLUMNS = (
    "user_id", "id", "name", "owner_name", "type", "cover_image_url", "description", "created_at", "last_played",
)


def user_library(t: Tables, ids: Ids = None) -> DataFrame:
    """Every library item of every existing user, with display name, cover and
    description resolved from playlists, artists or albums by the item's type."""
    users = t.users.select(F.col("id").alias("user_id"), F.col("username").alias("owner_name"))
    links = asked(t.playlist_user, "user_id", ids).join(users, "user_id")
    # A left join can't pass over the items that nobody asked for, a semi join can.
    items = None if ids is None else links.select("playlist_id")
    p = asked(t.playlists, "id", items).select(
        F.col("id").alias("_pid"), F.col("name").alias("_pname"),
        F.col("cover_image_url").alias("_pcover"), F.col("description").alias("_pdesc"),
    )
    ar = asked(t.artists, "id", items).select(F.col("id").alias("_arid"), F.col("name").alias("_arname"), F.col("image_url").alias("_arimg"))
    al = asked(t.albums, "id", items).select(F.col("id").alias("_alid"), F.col("name").alias("_alname"), F.col("image_url").alias("_alimg"))
    j = (
        links.join(p, links.playlist_id == p._pid, "left")
        .join(ar, (links.playlist_id == ar._arid) & (links.type == "artist"), "left")
        .join(al, (links.playlist_id == al._alid) & links.type.isin(*ALBUM_TYPES), "left")
    )
    is_artist = F.col("_arid").isNotNull()
    is_album = F.col("_alid").isNotNull()
    name = F.when(is_artist, F.col("_arname")).when(is_album, F.col("_alname")).otherwise(F.col("_pname"))
    cover = F.when(is_artist, F.col("_arimg")).when(is_album, F.col("_alimg")).otherwise(F.col("_pcover"))
    desc = (
        F.when(is_artist, F.concat(F.lit("Playlist của nghệ sĩ "), F.col("_arname")))
        .when(is_album, F.concat(F.lit("Single: "), F.col("_alname")))
        .otherwise(F.col("_pdesc"))
    )
    return j.select(
        "user_id",
        F.col("playlist_id").alias("id"),
        name.alias("name"),
        "owner_name",
        "type",
        cover.alias("cover_image_url"),
        desc.alias("description"),
        "created_at",
        "last_played",
    )


def library_display(t: Tables, items: DataFrame | None = None) -> DataFrame:
    """Library items as the sidebar shows them: owner text and a default cover."""
    items = user_library(t) if items is None else items
    ar = t.artists.select(F.col("id").alias("_arid"), F.col("name").alias("_arname"))
    ai = album_info(t).select(F.col("id").alias("_alid"), F.col("artist_name").alias("_alartists"))
    j = items.join(ar, (items.id == ar._arid) & (items.type == "artist"), "left").join(
        ai, (items.id == ai._alid) & items.type.isin(*ALBUM_TYPES), "left"
    )
    owner = (
        F.when(F.col("type") == "playlist", F.col("owner_name"))
        .when(F.col("type") == "artist", F.col("_arname"))
        .when(F.col("type").isin(*ALBUM_TYPES), F.col("_alartists"))
    )
    cover = F.when(
        (F.col("type") != "playlist") & (F.col("cover_image_url").isNull() | (F.col("cover_image_url") == "")),
        F.lit(DEFAULT_COVER),
    ).otherwise(F.col("cover_image_url"))
    return j.select("user_id", "id", "type", "name", owner.alias("owner"), cover.alias("cover"))


def custom_playlists(items: DataFrame) -> DataFrame:
    """Items of type ``playlist`` not named exactly ``Liked Songs`` (null names kept)."""
    keep = (F.col("type") == "playlist") & ~F.coalesce(F.col("name") == LIKED_SONGS, F.lit(False))
    return items.filter(keep).select("user_id", "id", "name")


def library_sections(items: DataFrame) -> DataFrame:
    """Split libraries into playlists, saved albums and liked artists; other types drop."""
    section = (
        F.when(F.col("type") == "playlist", "playlists")
        .when(F.col("type").isin(*ALBUM_TYPES), "albums")
        .when(F.col("type") == "artist", "artists")
    )
    return items.select(
        "user_id", "id", section.alias("section"), "name", F.coalesce(F.col("owner_name"), F.lit("")).alias("subtitle")
    ).filter(F.col("section").isNotNull())


def sort_library(items: DataFrame, by: str = "created_at") -> DataFrame:
    """Number every user's items from 1: newest added first, newest played first, or
    (any other value) by name in Unicode collation order; nulls last, ties by id."""
    if by == "created_at":
        order = [F.col("created_at").desc_nulls_last()]
    elif by == "played":
        order = [F.col("last_played").desc_nulls_last()]
    else:
        order = [F.collate(F.col("name"), "UNICODE").asc_nulls_last()]
    w = Window.partitionBy("user_id").orderBy(*order, F.col("id"))
    return items.select("user_id", "id", F.row_number().over(w).alias("position"))


def filter_library(items: DataFrame, term: str, kind: str | None = None) -> DataFrame:
    """Items whose name contains ``term`` ignoring case (plain substring), optionally
    limited to a kind; kind ``album`` means types containing single or composite."""
    cond = F.lower(F.col("name")).contains(term.lower())
    if kind is not None:
        if kind == "album":
            cond = cond & (F.col("type").contains("single") | F.col("type").contains("composite"))
        else:
            cond = cond & F.col("type").contains(kind)
    return items.filter(F.coalesce(cond, F.lit(False))).select("user_id", "id", "name", "type")


def _liked_links(t: Tables, ids: Ids = None) -> DataFrame:
    links = asked(t.playlist_user, "user_id", ids)
    liked = asked(t.playlists, "id", None if ids is None else links.select("playlist_id")).filter(F.col("name") == LIKED_SONGS).select(F.col("id").alias("playlist_id"))
    return links.join(liked, "playlist_id", "left_semi")


def liked_track_ids(t: Tables, ids: Ids = None) -> DataFrame:
    """Raw liked ids per user: one row per (liked-playlist link, playlist track)."""
    links = _liked_links(t, ids).select("playlist_id", "user_id")
    return links.join(t.playlist_tracks, "playlist_id").select("user_id", "track_id")


def liked_tracks(t: Tables, ids: Ids = None) -> DataFrame:
    """Every user's liked tracks as cards, merged over all their Liked Songs
    playlists; ``date_added`` is the latest over those playlists."""
    links = _liked_links(t, ids).select("playlist_id", "user_id")
    per_track = (
        links.join(t.playlist_tracks, "playlist_id")
        .groupBy("user_id", "track_id")
        .agg(F.max("date_added").alias("_added"))
    )
    cards = catalog_cards(t, None if ids is None else per_track.select("track_id"))
    return per_track.join(cards, per_track.track_id == cards.id).select(
        "user_id", *CARD_COLUMNS, iso_timestamp(F.col("_added")).alias("date_added")
    )


def liked_playlist(t: Tables, ids: Ids = None) -> DataFrame:
    """The one playlist each user's likes go to: the earliest-linked Liked Songs
    playlist (created_at nulls last, then smallest playlist id)."""
    return _liked_links(t, ids).groupBy("user_id").agg(
        F.min_by(
            F.col("playlist_id"),
            F.struct(F.col("created_at").isNull(), F.col("created_at"), F.col("playlist_id")),
        ).alias("playlist_id")
    )


def flag_liked(t: Tables) -> DataFrame:
    """For every held playlist (type ``playlist``) and its tracks, whether the holder liked each."""
    links = t.playlist_user.filter(F.col("type") == "playlist").select("user_id", "playlist_id")
    rows = links.join(playlist_songs(t).select("playlist_id", "id"), "playlist_id")
    liked = liked_track_ids(t).distinct().select("user_id", F.col("track_id").alias("id"), F.lit(True).alias("_l"))
    return rows.join(liked, ["user_id", "id"], "left").select(
        "user_id", "playlist_id", "id", F.coalesce(F.col("_l"), F.lit(False)).alias("is_liked")
    )


def flag_in_library(t: Tables) -> DataFrame:
    """For every (user, item) a user tried to save, whether it is already in their library."""
    pairs = (
        requests(t.app_events, "save_item", parse_body=False)
        .filter(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
        .select("user_id", "item_id")
        .distinct()
    )
    held = t.playlist_user.select("user_id", F.col("playlist_id").alias("item_id"), F.lit(True).alias("_h")).distinct()
    return pairs.join(held, ["user_id", "item_id"], "left").select(
        "user_id", "item_id", F.coalesce(F.col("_h"), F.lit(False)).alias("is_added")
    )


def owners(t: Tables) -> DataFrame:
    """(user_id, playlist_id) pairs where the user owns the playlist (type ``playlist``)."""
    return t.playlist_user.filter(F.col("type") == "playlist").select("user_id", "playlist_id").distinct()


PLAYLIST_CHANGE_ACTIONS = ("add_track", "remove_track", "edit_playlist", "delete_playlist")


def owned_requests(t: Tables) -> DataFrame:
    """Playlist change requests split by whether the requester owns the playlist."""
    reqs = requests(t.app_events, *PLAYLIST_CHANGE_ACTIONS, parse_body=False).select(
        "event_id", "action", "user_id", "item_id"
    )
    own = owners(t).select("user_id", F.col("playlist_id").alias("item_id"), F.lit(True).alias("_o"))
    return reqs.join(own, ["user_id", "item_id"], "left").select(
        "event_id", "action", "user_id", "item_id", F.coalesce(F.col("_o"), F.lit(False)).alias("owned")
    )


def user_profile(t: Tables, ids: Ids = None) -> DataFrame:
    """Public profile of every user; never the password hash."""
    return asked(t.users, "id", ids).select("id", "username", "email", "birthdate", "gender")


def parse_roles_of(t: Tables) -> DataFrame:
    """Every user's role list (split on commas, untrimmed; empty means ``user``)."""
    return t.users.select("id", parse_roles(F.col("roles")).alias("role_list"))


def users_with_role(t: Tables, role: str = "admin") -> DataFrame:
    """Users whose parsed role list holds ``role`` exactly (case and spaces count)."""
    return parse_roles_of(t).filter(F.array_contains(F.col("role_list"), role))


def resolve_identifiers(users: DataFrame, identifiers: DataFrame) -> DataFrame:
    """First user (smallest id) whose email or username equals each identifier.

    Two equi-joins and a union replace an ``OR`` condition, which would plan as
    a nested-loop join.
    """
    ids = identifiers.select("identifier").distinct()
    by_email = ids.join(users.select(F.col("email").alias("identifier"), F.col("id")), "identifier")
    by_name = ids.join(users.select(F.col("username").alias("identifier"), F.col("id")), "identifier")
    return by_email.unionByName(by_name).groupBy("identifier").agg(F.min("id").alias("user_id"))


def resolve_users(t: Tables) -> DataFrame:
    """Resolve every logged sign-up email and username to a user id."""
    r = requests(t.app_events, "signup").filter("body_ok")
    idents = r.select(F.col("b.email").alias("identifier")).unionByName(
        r.select(F.col("b.username").alias("identifier"))
    ).filter(F.col("identifier").isNotNull())
    return resolve_identifiers(t.users, idents)
