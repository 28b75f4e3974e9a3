"""Bulk table changes: client requests from the event log applied as batch jobs.

Each job takes the log's requests of one kind, decides an ``outcome`` for
every request (``applied`` or a reason: ``invalid``, ``forbidden``,
``not_found``, ``conflict``) and returns the changed tables.  Requests apply
one at a time in order of ``(ts, event_id)``; each sees the tables as left by
earlier ones.  That order is expressed set-wise:

* a decision that depends only on the stored tables is a join;
* "the first request per key wins" is a partial/final ``min`` of
  ``(ts, event_id)`` per key joined back to the requests, which, unlike a
  window, never puts a hot key's requests into one task;
* the only true chains (e-mail uniqueness while e-mails move between users)
  are settled by a fixed-point iteration over running counts, and long ones
  group by group.

New ids are hashed from the request id, so a retried job produces the same
rows.  Results are DataFrames; the caller writes them to a new location.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackframe import schemas
from trackframe.functions.columns import bangkok_time, uuid_from
from trackframe.operators.claims import settle_groups
from trackframe.operators.events import requests, valid_date, validate_users
from trackframe.operators.library import liked_playlist, owners
from trackframe.session import checkpoint_dir
from trackframe.sources.tables import Tables

APPLIED = "applied"
LIBRARY_TYPES = ("artist", "single", "composite")
# Rounds of the fixed-point iteration over e-mail claims. Claims that settle later form long chains.
CLAIM_ROUNDS = 4
# Birthdate of an administrator's account that was created without one.
NO_BIRTHDATE = "1900-01-01"


@dataclass
class ChangeResult:
    """Outcome per request plus the tables the job changed."""

    outcomes: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    extra: dict[str, DataFrame] = field(default_factory=dict)


def _order(ts: str = "ts", rid: str = "event_id") -> Column:
    return F.struct(F.col(ts), F.col(rid))


def first_per_key(df: DataFrame, keys: list[str], ts: str = "ts", rid: str = "event_id") -> DataFrame:
    """Flag ``_first``: the request is the earliest of its key by (ts, id).

    The earliest per key is a hash aggregate (partial before the shuffle), then
    joined back; adaptive execution splits a hot key on the larger side.
    """
    firsts = df.groupBy(*keys).agg(F.min(_order(ts, rid)).alias("_first_o"))
    j = df.join(firsts, keys, "left")
    return j.withColumn("_first", F.coalesce(_order(ts, rid) == F.col("_first_o"), F.lit(False))).drop("_first_o")


def _known_user(t: Tables, reqs: DataFrame) -> DataFrame:
    users = t.users.select(F.col("id").alias("user_id"), F.lit(True).alias("_known"))
    return reqs.join(users, "user_id", "left").withColumn("_known", F.coalesce(F.col("_known"), F.lit(False)))


def _outcome(*rules: tuple[Column, str]) -> Column:
    expr = None
    for cond, reason in rules:
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    return expr.otherwise(APPLIED)


def _owned(t: Tables, reqs: DataFrame) -> DataFrame:
    own = owners(t).select("user_id", F.col("playlist_id").alias("item_id"), F.lit(True).alias("_owner"))
    return reqs.join(own, ["user_id", "item_id"], "left").withColumn(
        "_owner", F.coalesce(F.col("_owner"), F.lit(False))
    )


def _present(df: DataFrame, keys: list[str], flag: str, stored: DataFrame) -> DataFrame:
    s = stored.select(*keys).distinct().withColumn(flag, F.lit(True))
    return df.join(s, keys, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


# ---------------------------------------------------------------- playlists


def create_playlists(t: Tables) -> ChangeResult:
    """A new playlist and its owner link for every valid create request."""
    checkpoint_dir(t.spark)
    r = _known_user(t, requests(t.app_events, "create_playlist")).checkpoint()
    out = r.withColumn(
        "outcome",
        _outcome((~F.col("_known"), "forbidden"), (~F.col("body_ok") | F.col("b.name").isNull(), "invalid")),
    ).withColumn("playlist_id", F.when(F.col("outcome") == APPLIED, uuid_from(F.lit("playlist"), F.col("event_id"))))
    ok = out.filter(F.col("outcome") == APPLIED)
    new_playlists = ok.select(
        F.col("playlist_id").alias("id"),
        F.col("b.name").alias("name"),
        F.coalesce(F.col("b.description"), F.lit("")).alias("description"),
        F.col("b.cover_image_url").alias("cover_image_url"),
    )
    new_links = ok.select(
        "playlist_id", "user_id", F.lit("playlist").alias("type"),
        F.col("local_ts").alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("last_played"),
    )
    return ChangeResult(
        out.select("event_id", "outcome", "playlist_id"),
        {
            "playlists": t.playlists.unionByName(new_playlists),
            "playlist_user": t.playlist_user.unionByName(new_links),
        },
    )


def edit_playlists(t: Tables) -> ChangeResult:
    """Owners' edits; per column the last applied non-null value wins (empty text replaces)."""
    r = _owned(t, _known_user(t, requests(t.app_events, "edit_playlist")))
    r = _present(r.withColumn("id", F.col("item_id")), ["id"], "_exists", t.playlists)
    out = r.withColumn(
        "outcome",
        _outcome(
            (~F.col("_known"), "forbidden"),
            (~F.col("_owner"), "forbidden"),
            (~F.col("_exists"), "not_found"),
            (~F.col("body_ok"), "invalid"),
        ),
    )
    ok = out.filter(F.col("outcome") == APPLIED)
    cols = ("name", "description", "cover_image_url")
    latest = ok.groupBy("id").agg(
        *[F.max_by(F.col(f"b.{c}"), F.when(F.col(f"b.{c}").isNotNull(), _order())).alias(f"_new_{c}") for c in cols]
    )
    p = t.playlists.join(latest, "id", "left")
    updated = p.select("id", *[F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) for c in cols])
    return ChangeResult(out.select("event_id", "outcome"), {"playlists": updated})


def delete_playlists(t: Tables) -> ChangeResult:
    """Owners' deletes: the playlist row, its tracks and the caller's link go."""
    checkpoint_dir(t.spark)
    r = _owned(t, _known_user(t, requests(t.app_events, "delete_playlist", parse_body=False))).checkpoint()
    r = first_per_key(r, ["user_id", "item_id"])
    out = r.withColumn(
        "outcome",
        _outcome((~F.col("_known"), "forbidden"), (~F.col("_owner") | ~F.col("_first"), "not_found")),
    )
    ok = out.filter(F.col("outcome") == APPLIED).select("user_id", F.col("item_id").alias("playlist_id"))
    gone = ok.select("playlist_id").distinct()
    return ChangeResult(
        out.select("event_id", "outcome"),
        {
            "playlists": t.playlists.join(gone.withColumnRenamed("playlist_id", "id"), "id", "left_anti"),
            "playlist_tracks": t.playlist_tracks.join(gone, "playlist_id", "left_anti"),
            "playlist_user": t.playlist_user.join(ok, ["user_id", "playlist_id"], "left_anti"),
        },
    )


def add_playlist_tracks(t: Tables) -> ChangeResult:
    """Owners add tracks; a track already in the playlist (stored or added earlier) conflicts."""
    r = _owned(t, _known_user(t, requests(t.app_events, "add_track", parse_body=False)))
    valid = F.col("_known") & F.col("track_id").isNotNull() & F.col("item_id").isNotNull() & F.col("_owner")
    r = r.withColumn("_valid", valid).withColumn("playlist_id", F.col("item_id"))
    cand = first_per_key(r.filter("_valid"), ["playlist_id", "track_id"]).select("event_id", "_first")
    r = r.join(cand, "event_id", "left")
    r = _present(r, ["playlist_id", "track_id"], "_stored", t.playlist_tracks)
    out = r.withColumn(
        "outcome",
        _outcome(
            (~F.col("_known"), "forbidden"),
            (F.col("track_id").isNull() | F.col("item_id").isNull(), "invalid"),
            (~F.col("_owner"), "forbidden"),
            (F.col("_stored") | ~F.col("_first"), "conflict"),
        ),
    )
    new_rows = out.filter(F.col("outcome") == APPLIED).select(
        "playlist_id", "track_id", F.col("local_ts").alias("date_added")
    )
    return ChangeResult(
        out.select("event_id", "outcome"), {"playlist_tracks": t.playlist_tracks.unionByName(new_rows)}
    )


def remove_playlist_tracks(t: Tables) -> ChangeResult:
    """Owners remove tracks; the first request for a stored row removes it, later ones find nothing."""
    r = _owned(t, _known_user(t, requests(t.app_events, "remove_track", parse_body=False)))
    r = r.withColumn("playlist_id", F.col("item_id"))
    valid = F.col("_known") & F.col("_owner")
    cand = first_per_key(r.filter(valid), ["playlist_id", "track_id"]).select("event_id", "_first")
    r = _present(r.join(cand, "event_id", "left"), ["playlist_id", "track_id"], "_stored", t.playlist_tracks)
    out = r.withColumn(
        "outcome",
        _outcome(
            (~F.col("_known"), "forbidden"),
            (~F.col("_owner"), "forbidden"),
            (~F.col("_stored") | ~F.coalesce(F.col("_first"), F.lit(False)), "not_found"),
        ),
    )
    gone = out.filter(F.col("outcome") == APPLIED).select("playlist_id", "track_id")
    return ChangeResult(
        out.select("event_id", "outcome"),
        {"playlist_tracks": t.playlist_tracks.join(gone, ["playlist_id", "track_id"], "left_anti")},
    )


# ---------------------------------------------------------------- likes


def _liked_targets(t: Tables, valid: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Target liked playlist per requesting user, creating one where missing.

    Returns ``(targets(user_id, target, _created), new_playlists, new_links)``;
    a created playlist is stamped with the user's first valid request.
    """
    existing = liked_playlist(t).select("user_id", F.col("playlist_id").alias("target"))
    users = valid.groupBy("user_id").agg(F.min_by("local_ts", _order()).alias("_first_ts"))
    j = users.join(existing, "user_id", "left")
    targets = j.select(
        "user_id",
        F.coalesce(F.col("target"), uuid_from(F.lit("liked"), F.col("user_id"))).alias("target"),
        F.col("target").isNull().alias("_created"),
        "_first_ts",
    )
    created = targets.filter("_created")
    new_playlists = created.select(
        F.col("target").alias("id"),
        F.lit(schemas.LIKED_SONGS).alias("name"),
        F.lit(schemas.LIKED_SONGS_DESCRIPTION).alias("description"),
        F.lit(schemas.DEFAULT_LIKED_COVER).alias("cover_image_url"),
    )
    new_links = created.select(
        F.col("target").alias("playlist_id"), "user_id", F.lit("playlist").alias("type"),
        F.col("_first_ts").alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("last_played"),
    )
    return targets.drop("_first_ts"), new_playlists, new_links


def like_tracks(t: Tables) -> ChangeResult:
    """Add liked tracks to each user's liked playlist, creating it when missing."""
    # The requests feed four written outputs; cut lineage so the log is scanned once.
    checkpoint_dir(t.spark)
    r = _known_user(t, requests(t.app_events, "like", parse_body=False)).checkpoint()
    valid = r.filter(F.col("_known") & F.col("track_id").isNotNull())
    targets, new_playlists, new_links = _liked_targets(t, valid)
    v = valid.join(targets, "user_id").withColumn("playlist_id", F.col("target"))
    # Two users may share a liked playlist, so the playlist decides who was first.
    v = first_per_key(v, ["playlist_id", "track_id"])
    v = _present(v, ["playlist_id", "track_id"], "_stored", t.playlist_tracks)
    v = v.withColumn("_v_outcome", F.when(F.col("_stored") | ~F.col("_first"), "conflict").otherwise(APPLIED))
    out = r.join(v.select("event_id", "_v_outcome"), "event_id", "left").withColumn(
        "outcome",
        F.when(~F.col("_known"), "forbidden").when(F.col("track_id").isNull(), "invalid").otherwise(F.col("_v_outcome")),
    )
    new_rows = v.filter(F.col("_v_outcome") == APPLIED).select(
        "playlist_id", "track_id", F.col("local_ts").alias("date_added")
    )
    return ChangeResult(
        out.select("event_id", "outcome"),
        {
            "playlists": t.playlists.unionByName(new_playlists),
            "playlist_user": t.playlist_user.unionByName(new_links),
            "playlist_tracks": t.playlist_tracks.unionByName(new_rows),
        },
    )


def unlike_tracks(t: Tables) -> ChangeResult:
    """Remove unliked tracks from each user's liked playlist; an absent track still applies."""
    r = _known_user(t, requests(t.app_events, "unlike", parse_body=False))
    target = liked_playlist(t).select("user_id", F.col("playlist_id").alias("_target"))
    r = r.join(target, "user_id", "left")
    out = r.withColumn(
        "outcome", _outcome((~F.col("_known"), "forbidden"), (F.col("_target").isNull(), "not_found"))
    )
    gone = out.filter(F.col("outcome") == APPLIED).select(F.col("_target").alias("playlist_id"), "track_id")
    return ChangeResult(
        out.select("event_id", "outcome"),
        {"playlist_tracks": t.playlist_tracks.join(gone.distinct(), ["playlist_id", "track_id"], "left_anti")},
    )


def settle_likes(events: DataFrame) -> DataFrame:
    """Final liked state per (user, track): the like or unlike with the greatest
    ``(ts, event_id)`` decides; late older events change nothing."""
    r = requests(events, "like", "unlike", parse_body=False).filter(
        F.col("user_id").isNotNull() & F.col("track_id").isNotNull()
    )
    d = r.groupBy("user_id", "track_id").agg(
        F.max_by(F.struct("action", "event_id", "ts", "local_ts"), _order()).alias("d")
    )
    return d.select(
        "user_id",
        "track_id",
        (F.col("d.action") == "like").alias("is_liked"),
        F.col("d.event_id").alias("decided_by"),
        F.col("d.ts").alias("decided_at"),
        F.col("d.local_ts").alias("local_ts"),
    )


def toggle_likes(t: Tables) -> ChangeResult:
    """Settle liked state per (user, track) and update liked playlists to match."""
    state = settle_likes(t.app_events)
    known = _known_user(t, state).filter("_known")
    liked = known.filter("is_liked").withColumn("event_id", F.col("decided_by")).withColumn("ts", F.col("decided_at"))
    targets, new_playlists, new_links = _liked_targets(t, liked)
    # Holders of a shared liked playlist may differ: their final states apply in time order,
    # so a track stays if it was liked after its last unlike.
    when = F.struct("decided_at", "decided_by", "local_ts")
    likes = liked.join(targets, "user_id").select(F.col("target").alias("playlist_id"), "track_id", when.alias("at"))
    existing = liked_playlist(t).select("user_id", "playlist_id")
    drop = known.filter(~F.col("is_liked")).join(existing, "user_id").groupBy("playlist_id", "track_id").agg(F.max(when).alias("last"))
    add = likes.join(drop, ["playlist_id", "track_id"], "left").filter(F.col("last").isNull() | (F.col("at") > F.col("last")))
    add = add.groupBy("playlist_id", "track_id").agg(F.min("at")["local_ts"].alias("date_added"))
    kept = t.playlist_tracks.join(drop, ["playlist_id", "track_id"], "left_anti")
    tracks = kept.unionByName(add.join(kept, ["playlist_id", "track_id"], "left_anti"))
    return ChangeResult(
        state.select("user_id", "track_id", "is_liked", "decided_by"),
        {
            "playlists": t.playlists.unionByName(new_playlists),
            "playlist_user": t.playlist_user.unionByName(new_links),
            "playlist_tracks": tracks,
        },
    )


# ---------------------------------------------------------------- library


def _placeholders(t: Tables, saved: DataFrame) -> DataFrame:
    """A playlists row for each saved item that has none, named after the type it was first saved as."""
    firsts = first_per_key(saved, ["playlist_id"]).filter("_first")
    return firsts.join(t.playlists.select(F.col("id").alias("playlist_id")), "playlist_id", "left_anti").select(
        F.col("playlist_id").alias("id"),
        F.concat(F.upper(F.substring("type", 1, 1)), F.substring("type", 2, 1 << 20), F.lit(" Library Entry")).alias(
            "name"
        ),
        F.concat(F.lit("Library entry for "), F.col("type")).alias("description"),
        F.lit(None).cast("string").alias("cover_image_url"),
    )


def add_to_library(t: Tables) -> ChangeResult:
    """Save artists and albums; a missing playlists row gets a placeholder first."""
    checkpoint_dir(t.spark)
    r = _known_user(t, requests(t.app_events, "save_item")).withColumn("type", F.col("b.type")).checkpoint()
    bad = ~F.coalesce(F.col("type").isin(*LIBRARY_TYPES), F.lit(False)) | F.col("item_id").isNull()
    r = r.withColumn("_valid", F.col("_known") & ~bad).withColumn("playlist_id", F.col("item_id"))
    cand = first_per_key(r.filter("_valid"), ["user_id", "playlist_id"]).select("event_id", "_first")
    r = _present(r.join(cand, "event_id", "left"), ["user_id", "playlist_id"], "_stored", t.playlist_user)
    out = r.withColumn(
        "outcome",
        _outcome((~F.col("_known"), "forbidden"), (bad, "invalid"), (F.col("_stored") | ~F.col("_first"), "conflict")),
    )
    ok = out.filter(F.col("outcome") == APPLIED)
    new_links = ok.select(
        "playlist_id", "user_id", "type", F.col("local_ts").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("last_played"),
    )
    return ChangeResult(
        out.select("event_id", "outcome"),
        {
            "playlists": t.playlists.unionByName(_placeholders(t, ok)),
            "playlist_user": t.playlist_user.unionByName(new_links),
        },
    )


def remove_from_library(t: Tables) -> ChangeResult:
    """Remove saved items; the first request for a stored link removes it."""
    r = _known_user(t, requests(t.app_events, "remove_item", parse_body=False)).withColumn(
        "playlist_id", F.col("item_id")
    )
    cand = first_per_key(r.filter("_known"), ["user_id", "playlist_id"]).select("event_id", "_first")
    r = _present(r.join(cand, "event_id", "left"), ["user_id", "playlist_id"], "_stored", t.playlist_user)
    out = r.withColumn(
        "outcome",
        _outcome(
            (~F.col("_known"), "forbidden"),
            (~F.col("_stored") | ~F.coalesce(F.col("_first"), F.lit(False)), "not_found"),
        ),
    )
    gone = out.filter(F.col("outcome") == APPLIED).select("user_id", "playlist_id")
    return ChangeResult(
        out.select("event_id", "outcome"),
        {"playlist_user": t.playlist_user.join(gone, ["user_id", "playlist_id"], "left_anti")},
    )


def _in_turn(r: DataFrame, keys: list[str], stored: DataFrame, add: str, row: Column) -> tuple[DataFrame, DataFrame]:
    """Apply valid adds and removals of single rows one after another.

    Each request finds its row as the one before it with the same keys left it.
    Returns the requests with their ``outcome``, and the table afterwards.  ``row``
    is a struct of the other columns that an add writes.
    """
    adds = F.col("action") == add
    before = F.lag(adds).over(Window.partitionBy(*keys).orderBy("ts", "event_id"))
    r = _present(r, keys, "_stored", stored).withColumn("_held", F.coalesce(before, F.col("_stored")))
    done = r.withColumn("outcome", _outcome((adds & F.col("_held"), "conflict"), (~adds & ~F.col("_held"), "not_found")))
    applied = F.col("outcome") == APPLIED
    last = done.groupBy(*keys).agg(
        F.max_by(adds, _order()).alias("_stays"),
        F.max_by(row, F.when(adds & applied, _order())).alias("_row"),
        F.max(~adds & applied).alias("_removed"),
    )
    kept = stored.join(last.filter("_removed"), keys, "left_anti")
    new = last.filter(F.col("_stays") & F.col("_row").isNotNull()).select(*keys, "_row.*")
    return done, kept.unionByName(new)


def change_playlist_tracks(t: Tables) -> ChangeResult:
    """Owners' adds and removals of playlist tracks in time order, so a track removed and added again stays."""
    checkpoint_dir(t.spark)
    r = _owned(t, _known_user(t, requests(t.app_events, "add_track", "remove_track", parse_body=False)))
    no_target = (F.col("action") == "add_track") & (F.col("track_id").isNull() | F.col("item_id").isNull())
    static = _outcome((~F.col("_known"), "forbidden"), (no_target, "invalid"), (~F.col("_owner"), "forbidden"))
    r = r.withColumn("playlist_id", F.col("item_id")).withColumn("_static", static).checkpoint()
    done, tracks = _in_turn(
        r.filter(F.col("_static") == APPLIED), ["playlist_id", "track_id"], t.playlist_tracks, "add_track",
        F.struct(F.col("local_ts").alias("date_added")),
    )
    refused = r.filter(F.col("_static") != APPLIED).select("event_id", F.col("_static").alias("outcome"))
    return ChangeResult(done.select("event_id", "outcome").unionByName(refused), {"playlist_tracks": tracks})


def change_library(t: Tables) -> ChangeResult:
    """Saves and removals of library items in time order, so an item removed and saved again stays."""
    checkpoint_dir(t.spark)
    r = _known_user(t, requests(t.app_events, "save_item", "remove_item")).withColumn("type", F.col("b.type"))
    bad = ~F.coalesce(F.col("type").isin(*LIBRARY_TYPES), F.lit(False)) | F.col("item_id").isNull()
    static = _outcome((~F.col("_known"), "forbidden"), ((F.col("action") == "save_item") & bad, "invalid"))
    r = r.withColumn("playlist_id", F.col("item_id")).withColumn("_static", static).checkpoint()
    done, links = _in_turn(
        r.filter(F.col("_static") == APPLIED), ["user_id", "playlist_id"], t.playlist_user, "save_item",
        F.struct("type", F.col("local_ts").alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("last_played")),
    )
    refused = r.filter(F.col("_static") != APPLIED).select("event_id", F.col("_static").alias("outcome"))
    saved = done.filter((F.col("action") == "save_item") & (F.col("outcome") == APPLIED))
    return ChangeResult(
        done.select("event_id", "outcome").unionByName(refused),
        {"playlists": t.playlists.unionByName(_placeholders(t, saved)), "playlist_user": links},
    )


def last_played_updates(links: DataFrame, plays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(updated links, forbidden plays)`` from plays ``(event_id, ts, user_id, item_id)``.

    The newest play per link is a partial/final ``max`` aggregate, so a heavily
    played item never lands in one task; the new value never moves back.
    """
    keys = links.select("user_id", F.col("playlist_id").alias("item_id")).distinct().withColumn("_held", F.lit(True))
    p = plays.join(keys, ["user_id", "item_id"], "left")
    forbidden = p.filter(F.col("_held").isNull()).select("event_id", "user_id", "item_id", F.lit("forbidden").alias("reason"))
    newest = (
        p.filter(F.col("_held"))
        .groupBy("user_id", F.col("item_id").alias("playlist_id"))
        .agg(bangkok_time(F.max("ts")).alias("_new"))
    )
    updated = links.join(newest, ["user_id", "playlist_id"]).select(
        "playlist_id", "user_id", F.greatest(F.col("last_played"), F.col("_new")).alias("last_played")
    )
    return updated, forbidden


def update_last_played(t: Tables) -> ChangeResult:
    """Set last-played times of library items from the log's play events."""
    plays = requests(t.app_events, "play", parse_body=False).select("event_id", "ts", "user_id", "item_id")
    updated, forbidden = last_played_updates(t.playlist_user, plays)
    new_links = t.playlist_user.join(
        updated.withColumnRenamed("last_played", "_lp"), ["playlist_id", "user_id"], "left"
    ).select(
        "playlist_id", "user_id", "type", "created_at", F.coalesce(F.col("_lp"), F.col("last_played")).alias("last_played")
    )
    return ChangeResult(updated, {"playlist_user": new_links}, {"forbidden_plays": forbidden})


# ---------------------------------------------------------------- users


def register_users(t: Tables, cover: str = schemas.DEFAULT_LIKED_COVER) -> ChangeResult:
    """Register valid sign-ups; the first request per unused e-mail wins."""
    v = validate_users(t.app_events)
    v = _present(v, ["email"], "_taken", t.users.select("email"))
    cand = first_per_key(v.filter(F.col("reason").isNull() & ~F.col("_taken")), ["email"]).select("event_id", "_first")
    v = v.join(cand, "event_id", "left")
    out = v.withColumn(
        "outcome",
        _outcome((F.col("reason").isNotNull(), "invalid"), (F.col("_taken") | ~F.coalesce(F.col("_first"), F.lit(False)), "invalid")),
    ).withColumn("user_id", F.when(F.col("outcome") == APPLIED, uuid_from(F.lit("user"), F.col("event_id"))))
    ok = out.filter(F.col("outcome") == APPLIED).withColumn("_pid", uuid_from(F.lit("liked"), F.col("user_id")))
    new_users = ok.select(
        F.col("user_id").alias("id"), "username", "email", F.col("password_hash").alias("hashed_password"),
        "birthdate", "gender", F.lit("user").alias("roles"),
    )
    new_playlists = ok.select(
        F.col("_pid").alias("id"), F.lit(schemas.LIKED_SONGS).alias("name"),
        F.lit(schemas.LIKED_SONGS_DESCRIPTION).alias("description"), F.lit(cover).alias("cover_image_url"),
    )
    new_links = ok.select(
        F.col("_pid").alias("playlist_id"), "user_id", F.lit("playlist").alias("type"),
        F.col("local_ts").alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("last_played"),
    )
    rejected = out.filter(F.col("outcome") != APPLIED).select(
        "event_id", F.coalesce(F.col("reason"), F.lit("email_taken")).alias("reason")
    )
    return ChangeResult(
        out.select("event_id", "outcome", "user_id"),
        {
            "users": t.users.unionByName(new_users),
            "playlists": t.playlists.unionByName(new_playlists),
            "playlist_user": t.playlist_user.unionByName(new_links),
        },
        {"rejected": rejected},
    )


def settle_unique_claims(claims: DataFrame, holders: DataFrame) -> DataFrame:
    """Decide which value changes succeed when values must stay unique.

    ``claims``: ``(rid, o, owner, value)`` requests in order ``o`` by which
    ``owner`` sets its value (null ``value``: the request always succeeds; it
    gives up the owner's value if the optional ``sets`` is true, else it changes
    nothing here).  ``holders``: ``(owner, value)`` before any request.
    A claim conflicts when another owner holds the value at that moment.
    Returns ``(rid, ok)``.

    Each round assumes the previous round's outcomes, rebuilds every owner's
    value timeline from the successful claims, and re-checks all claims against
    running counts of each value's holders, so many claims on one value cost no
    more than as many on different ones.  A claim's outcome depends only on earlier claims, so once the first
    ``i`` claims are right they stay right: each round settles one more at least.
    In chains of claims that come in no special order, fewer than half as many outcomes change from round to round.
    After ``CLAIM_ROUNDS`` in which more did, the rest are long chains, which
    :func:`settle_groups` decides one after another, each group in a task of its own.
    """
    if "kind" not in claims.columns:
        claims = claims.withColumn("kind", F.lit("value"))
    if "kind" not in holders.columns:
        holders = holders.withColumn("kind", F.lit("value"))
    if "sets" not in claims.columns:
        claims = claims.withColumn("sets", F.lit(False))
    c = claims.filter(F.col("value").isNotNull() | F.col("sets")).select("rid", "o", "owner", "kind", "value").checkpoint()
    ok = c.select("rid").distinct().withColumn("ok", F.lit(True)).checkpoint()
    left, before = CLAIM_ROUNDS, ok.count()
    while before:
        applied = c.join(ok.filter("ok"), "rid").select("owner", "kind", "o", "value")
        # Each owner's value of a kind holds from its claim until the owner's next successful claim of that kind.
        w = Window.partitionBy("owner", "kind").orderBy("o")
        seg = applied.select("owner", "kind", "o", "value", F.lead("o").over(w).alias("end"))
        first_change = applied.groupBy("owner", "kind").agg(F.min("o").alias("end"))
        original = holders.join(first_change, ["owner", "kind"], "left").select(
            "owner", "kind", F.lit(None).alias("o"), "value", "end"
        )
        segments = seg.unionByName(
            original.select("owner", "kind", F.col("o").cast(c.schema["o"].dataType), "value", "end")
        )
        segments = segments.filter(F.col("value").isNotNull() & F.col("owner").isNotNull())

        def marks(rows: DataFrame, at: str, turn: int, change: int, rid: Column) -> DataFrame:
            return rows.select("owner", "kind", "value", F.col(at).alias("o"), F.lit(turn).alias("turn"), F.lit(change).alias("change"), rid.alias("rid"))

        # At one moment a value is first given up, then asked for, then taken.
        nobody = F.lit(None).cast(c.schema["rid"].dataType)
        moments = (
            marks(segments.filter(F.col("end").isNotNull()), "end", 0, -1, nobody)
            .unionByName(marks(c.filter(F.col("value").isNotNull()), "o", 1, 0, F.col("rid")))
            .unionByName(marks(segments, "o", 2, 1, nobody))
        )

        def held_by(*keys: str) -> Column:
            return F.sum("change").over(Window.partitionBy(*keys).orderBy("o", "turn").rowsBetween(Window.unboundedPreceding, 0))

        others = held_by("kind", "value") - held_by("kind", "value", "owner")
        hit = moments.withColumn("others", others).filter(F.col("rid").isNotNull() & (F.col("others") > 0))
        conflicted = hit.select("rid").distinct().withColumn("_c", F.lit(True))
        checked = ok.join(conflicted, "rid", "left").select(
            "rid", F.col("_c").isNull().alias("ok"), (F.col("_c").isNull() != F.col("ok")).alias("changed")
        ).checkpoint()
        ok, changed = checked.select("rid", "ok"), checked.where("changed").count()
        left -= 2 * changed > before
        before = changed
        if changed and not left:
            ok = settle_groups(c, holders).checkpoint()
            break
    return claims.select("rid").distinct().join(ok, "rid", "left").select("rid", F.coalesce(F.col("ok"), F.lit(True)).alias("ok"))


def update_profiles(t: Tables) -> ChangeResult:
    """Apply profile updates in order; a null or empty value keeps the old one and
    an e-mail another user holds at that moment is a conflict."""
    r = _known_user(t, requests(t.app_events, "update_profile"))

    def given(c):
        return F.when(F.col(f"b.{c}") != "", F.col(f"b.{c}"))

    r = r.select(
        "event_id", "ts", "user_id", "_known", "body_ok",
        given("username").alias("n_username"), given("email").alias("n_email"),
        given("birthdate").alias("_birth_text"), given("gender").alias("n_gender"),
    ).withColumn("n_birthdate", valid_date(F.col("_birth_text")))
    static = _outcome(
        (~F.col("_known"), "forbidden"),
        (~F.col("body_ok") | (F.col("_birth_text").isNotNull() & F.col("n_birthdate").isNull()), "invalid"),
    )
    r = r.withColumn("_static", static)
    cand = r.filter(F.col("_static") == APPLIED)
    claims = cand.select(
        F.col("event_id").alias("rid"), _order().alias("o"), F.col("user_id").alias("owner"), F.col("n_email").alias("value")
    )
    holders = t.users.select(F.col("id").alias("owner"), F.col("email").alias("value"))
    settled = settle_unique_claims(claims, holders)
    out = r.join(settled.withColumnRenamed("rid", "event_id"), "event_id", "left").withColumn(
        "outcome", F.when(F.col("_static") != APPLIED, F.col("_static")).when(~F.col("ok"), "conflict").otherwise(APPLIED)
    )
    ok = out.filter(F.col("outcome") == APPLIED)
    cols = ("username", "email", "birthdate", "gender")
    latest = ok.groupBy("user_id").agg(
        *[F.max_by(F.col(f"n_{c}"), F.when(F.col(f"n_{c}").isNotNull(), _order())).alias(f"_new_{c}") for c in cols]
    )
    u = t.users.join(latest.withColumnRenamed("user_id", "id"), "id", "left")
    users = u.select(
        "id",
        F.coalesce("_new_username", "username").alias("username"),
        F.coalesce("_new_email", "email").alias("email"),
        "hashed_password",
        F.coalesce("_new_birthdate", "birthdate").alias("birthdate"),
        F.coalesce("_new_gender", "gender").alias("gender"),
        "roles",
    )
    return ChangeResult(out.select("event_id", "outcome"), {"users": users})


def has_admin(roles: Column) -> Column:
    return F.exists(F.split(F.coalesce(roles, F.lit("")), ","), lambda x: F.lower(F.trim(x)) == "admin")


def ensure_admins(t: Tables, identifiers: DataFrame) -> ChangeResult:
    """Make each identifier (``pos``, ``identifier``; applied in ``pos`` order) an
    administrator: promote the smallest-id user whose username or e-mail equals
    it, or create an account with the identifier's further fields.

    ``identifiers`` may hold ``hashed_password``, ``birthdate`` and ``gender`` for
    new accounts. Without a password hash nobody can sign in, and a missing
    birthdate becomes ``NO_BIRTHDATE``, since the column is never null."""
    from trackframe.operators.library import resolve_identifiers

    given = {"hashed_password": F.lit(""), "birthdate": F.lit(NO_BIRTHDATE).cast("date"), "gender": F.lit(None).cast("string")}
    fields = [(F.coalesce(F.col(c).cast(schemas.STORED_SCHEMAS["users"][c].dataType), default) if c in identifiers.columns else default).alias(c) for c, default in given.items()]
    supplied = identifiers.select("identifier", "pos", F.struct(*fields).alias("supplied"))
    ids = supplied.groupBy("identifier").agg(F.min("pos").alias("pos"), F.min_by("supplied", "pos").alias("supplied"))
    matched = resolve_identifiers(t.users, ids.select("identifier"))
    j = ids.join(matched, "identifier", "left")
    users = t.users.select(F.col("id").alias("user_id"), "roles")
    j = j.join(users, "user_id", "left")
    j = first_per_key(j.withColumn("_rid", F.col("identifier")), ["user_id"], ts="pos", rid="_rid")
    promoted_roles = (
        F.when(has_admin(F.col("roles")), F.col("roles"))
        .when(F.col("roles").isNull() | (F.col("roles") == ""), F.lit("admin"))
        .otherwise(F.concat(F.col("roles"), F.lit(",admin")))
    )
    new_id = uuid_from(F.lit("admin"), F.col("identifier"))
    out = j.select(
        "identifier",
        F.coalesce(F.col("user_id"), new_id).alias("user_id"),
        F.when(F.col("user_id").isNull(), "created")
        .when(F.col("_first") & ~has_admin(F.col("roles")), "promoted")
        .otherwise("unchanged")
        .alias("outcome"),
        F.when(F.col("user_id").isNull(), F.lit("admin")).otherwise(promoted_roles).alias("roles"),
        "supplied",
    )
    changed = out.filter(F.col("outcome") == "promoted").select(F.col("user_id").alias("id"), F.col("roles").alias("_r"))
    created = out.filter(F.col("outcome") == "created").select(
        F.col("user_id").alias("id"), F.col("identifier").alias("username"), F.col("identifier").alias("email"),
        "supplied.*", F.lit("admin").alias("roles"),
    )
    new_users = t.users.join(changed, "id", "left").select(
        "id", "username", "email", "hashed_password", "birthdate", "gender",
        F.coalesce(F.col("_r"), F.col("roles")).alias("roles"),
    ).unionByName(created)
    return ChangeResult(out.drop("supplied"), {"users": new_users})


# ---------------------------------------------------------------- generic admin rows


def _typed(values: Column, name: str) -> tuple[list[Column], Column]:
    """Columns of ``name`` cast from a text map, and a flag for a failed cast."""
    cols, bad = [], []
    for f in schemas.STORED_SCHEMAS[name].fields:
        text = values.getItem(f.name)
        typed = text.try_cast(f.dataType) if not isinstance(f.dataType, T.StringType) else text
        cols.append(typed.alias(f.name))
        bad.append(text.isNotNull() & typed.isNull())
    return cols, reduce(lambda a, b: a | b, bad)


def _invalid_all(rows: DataFrame) -> ChangeResult:
    return ChangeResult(rows.select("request_id", F.lit("invalid").alias("outcome")))


def insert_rows(t: Tables, name: str, rows: DataFrame) -> ChangeResult:
    """Insert text-map rows into a stored table with key, unique and NOT NULL checks."""
    if name not in schemas.STORED_SCHEMAS:
        return _invalid_all(rows)
    keys = list(schemas.key_of(name))
    required = keys + list(schemas.NOT_NULL.get(name, ()))
    cols, bad_cast = _typed(F.col("values"), name)
    r = rows.select("request_id", "ts", *cols, bad_cast.alias("_bad"))
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    r = r.withColumn("_missing", missing)
    r = _present(r, keys, "_stored", t.get(name))
    ok_static = ~F.col("_bad") & ~F.col("_missing") & ~F.col("_stored")
    uniques = list(schemas.UNIQUE_COLUMNS.get(name, ()))
    for u in uniques:
        r = _present(r, [u], f"_stored_{u}", t.get(name))
        ok_static = ok_static & ~F.col(f"_stored_{u}")
    r = r.withColumn("_ok_static", ok_static)
    cand = r.filter("_ok_static")
    if not uniques:
        firsts = first_per_key(cand, keys, rid="request_id").select("request_id", F.col("_first").alias("_ok"))
    else:
        # A key or a unique value taken by an earlier successful insert conflicts.
        kcol = F.to_json(F.struct(*keys))
        claims = cand.select(
            F.col("request_id").alias("rid"), _order(rid="request_id").alias("o"),
            F.col("request_id").alias("owner"), F.lit("key").alias("kind"), kcol.alias("value"),
        )
        for u in uniques:
            claims = claims.unionByName(
                cand.select(
                    F.col("request_id").alias("rid"), _order(rid="request_id").alias("o"),
                    F.col("request_id").alias("owner"), F.lit(u).alias("kind"), F.col(u).cast("string").alias("value"),
                )
            )
        holders = claims.limit(0).select("owner", "kind", "value")
        settled = settle_unique_claims(claims, holders)
        firsts = settled.groupBy("rid").agg(F.min(F.col("ok").cast("int")).alias("_ok")).select(
            F.col("rid").alias("request_id"), (F.col("_ok") == 1).alias("_ok")
        )
    r = r.join(firsts, "request_id", "left")
    out = r.withColumn(
        "outcome",
        _outcome((F.col("_bad"), "invalid"), (~F.coalesce(F.col("_ok"), F.lit(False)), "conflict")),
    )
    new_rows = out.filter(F.col("outcome") == APPLIED).select(*[f.name for f in schemas.STORED_SCHEMAS[name].fields])
    return ChangeResult(out.select("request_id", "outcome"), {name: t.get(name).unionByName(new_rows)})


def update_rows(t: Tables, name: str, rows: DataFrame) -> ChangeResult:
    """Set supplied non-key columns (null included) of rows found by full key."""
    if name not in schemas.STORED_SCHEMAS:
        return _invalid_all(rows)
    keys = list(schemas.key_of(name))
    fields = [f.name for f in schemas.STORED_SCHEMAS[name].fields]
    others = [c for c in fields if c not in keys]
    if not others:
        return _invalid_all(rows)
    cols, bad_cast = _typed(F.col("values"), name)
    supplied = {c: F.map_contains_key(F.col("values"), c) for c in fields}
    has_keys = reduce(lambda a, b: a & b, [supplied[k] for k in keys])
    has_other = reduce(lambda a, b: a | b, [supplied[c] for c in others])
    r = rows.select(
        "request_id", "ts", *cols, bad_cast.alias("_bad"), has_keys.alias("_keys"), has_other.alias("_other"),
        *[supplied[c].alias(f"_s_{c}") for c in others],
    )
    r = _present(r, keys, "_found", t.get(name))
    static = _outcome(
        (F.col("_bad") | ~F.col("_keys") | ~F.col("_other"), "invalid"),
        (~F.col("_found"), "not_found"),
    )
    r = r.withColumn("_static", static)
    if name == "users":
        cand = r.filter(F.col("_static") == APPLIED)
        claims = cand.select(
            F.col("request_id").alias("rid"), _order(rid="request_id").alias("o"), F.col("id").alias("owner"),
            F.when(F.col("_s_email"), F.col("email")).alias("value"), F.col("_s_email").alias("sets"),
        )
        holders = t.users.select(F.col("id").alias("owner"), F.col("email").alias("value"))
        settled = settle_unique_claims(claims, holders)
        r = r.join(settled.withColumnRenamed("rid", "request_id"), "request_id", "left")
        outcome = F.when(F.col("_static") != APPLIED, F.col("_static")).when(~F.col("ok"), "conflict").otherwise(APPLIED)
    else:
        outcome = F.col("_static")
    out = r.withColumn("outcome", outcome)
    ok = out.filter(F.col("outcome") == APPLIED)
    latest = ok.groupBy(*keys).agg(
        *[
            F.max_by(F.struct(F.col(c).alias("v")), F.when(F.col(f"_s_{c}"), _order(rid="request_id"))).alias(f"_n_{c}")
            for c in others
        ]
    )
    base = t.get(name).join(latest, keys, "left")
    updated = base.select(
        *keys, *[F.when(F.col(f"_n_{c}").isNotNull(), F.col(f"_n_{c}.v")).otherwise(F.col(c)).alias(c) for c in others]
    ).select(*fields)
    return ChangeResult(out.select("request_id", "outcome"), {name: updated})


def delete_rows(t: Tables, name: str, rows: DataFrame) -> ChangeResult:
    """Delete rows by full key with one-level cascades; a song's playlist rows go
    only when no credit of the track remains."""
    if name not in schemas.STORED_SCHEMAS:
        return _invalid_all(rows)
    keys = list(schemas.key_of(name))
    cols, bad_cast = _typed(F.col("values"), name)
    r = rows.select("request_id", "ts", *cols, bad_cast.alias("_bad"))
    r = _present(r, keys, "_found", t.get(name))
    cand = first_per_key(r.filter(~F.col("_bad") & F.col("_found")), keys, rid="request_id").select(
        "request_id", "_first"
    )
    r = r.join(cand, "request_id", "left")
    out = r.withColumn(
        "outcome",
        _outcome((F.col("_bad"), "invalid"), (~F.coalesce(F.col("_first"), F.lit(False)), "not_found")),
    )
    gone = out.filter(F.col("outcome") == APPLIED).select(*keys)
    tables = {name: t.get(name).join(gone, keys, "left_anti")}
    if name == "users":
        tables["playlist_user"] = t.playlist_user.join(gone.withColumnRenamed("id", "user_id"), "user_id", "left_anti")
    elif name == "playlists":
        g = gone.withColumnRenamed("id", "playlist_id")
        tables["playlist_tracks"] = t.playlist_tracks.join(g, "playlist_id", "left_anti")
        tables["playlist_user"] = t.playlist_user.join(g, "playlist_id", "left_anti")
    elif name == "songs":
        remaining = tables["songs"].select("track_id").distinct()
        orphaned = gone.select("track_id").distinct().join(remaining, "track_id", "left_anti")
        tables["playlist_tracks"] = t.playlist_tracks.join(orphaned, "track_id", "left_anti")
    return ChangeResult(out.select("request_id", "outcome"), tables)
