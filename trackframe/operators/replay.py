"""Replay of library requests, each judged by the tables as they stood at its own time.

Nothing is applied event by event. Whether a user holds an item depends on that
user's requests for that item alone, so the periods in which links exist come
first. They tell which deletes took effect, hence when playlists existed and what
they were called, hence which playlist a like went to, and at last what happened
to each track of a playlist. Every step is a join of requests with the periods
found before, so a busy account's requests spread over many tasks.

Times are ``o``, a struct of ``ts`` and ``event_id``. A period runs from ``begun`` to
``ended``; null stands for before and after the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackframe import schemas
from trackframe.functions.columns import is_json_object, uuid_from
from trackframe.operators.changes import APPLIED, LIBRARY_TYPES, ChangeResult
from trackframe.operators.events import requests
from trackframe.session import checkpoint_dir
from trackframe.sources.tables import Tables

BODY = "name string, description string, cover_image_url string, type string"
DETAILS = ("name", "description", "cover_image_url")
LINK = ["user_id", "item_id"]
TRACK = ["playlist_id", "track_id"]


def _never() -> Column:
    return F.lit(None).cast("timestamp_ntz")


def _within(begun: Column, ended: Column, o: Column) -> Column:
    return (begun.isNull() | (begun < o)) & (ended.isNull() | (o < ended))


def previous(df: DataFrame, keys: list[str], value: Column, name: str) -> DataFrame:
    """Add the ``value`` of the request before each one with the same keys.

    Requests are ordered within a day, and only each day's last one is passed on
    to the next, so a key with very many requests isn't sorted in one task.
    """
    dated = df.withColumn("_day", F.to_date("o.ts")).withColumn("_value", value)
    days = dated.groupBy(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_day").alias("_of")).agg(F.max_by("_value", "o").alias("_last"))
    days = days.withColumn("_before", F.lag("_last").over(Window.partitionBy(*[f"_{k}" for k in keys]).orderBy("_of"))).drop("_last")
    within = dated.withColumn("_within", F.lag("_value").over(Window.partitionBy(*keys, "_day").orderBy("o")))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return within.join(days, [*same, F.col("_day") == F.col("_of")], "left").select(*df.columns, F.coalesce("_within", "_before").alias(name))


def library_requests(t: Tables) -> DataFrame:
    """Requests about library items and playlists, with a ``refused`` reason where no table needs to be asked."""
    actions = ("create_playlist", "edit_playlist", "delete_playlist", "add_track", "remove_track", "save_item", "remove_item", "like", "unlike", "play")
    body = F.when(is_json_object(F.col("body")), F.from_json("body", BODY))
    action = F.col("action")
    invalid = (
        ((action == "create_playlist") & F.col("b.name").isNull())
        | ((action == "save_item") & (~F.coalesce(F.col("b.type").isin(*LIBRARY_TYPES), F.lit(False)) | F.col("item_id").isNull()))
        | ((action == "add_track") & (F.col("item_id").isNull() | F.col("track_id").isNull()))
        | ((action == "like") & F.col("track_id").isNull())
    )
    users = t.users.select(F.col("id").alias("user_id"), F.lit(True).alias("known"))
    r = requests(t.app_events, *actions, parse_body=False).withColumn("b", body).join(users, "user_id", "left")
    refused = F.when(F.col("known").isNull(), "forbidden").when(invalid, "invalid")
    made = F.when(action == "create_playlist", uuid_from(F.lit("playlist"), F.col("event_id")))
    return r.select("event_id", F.struct("ts", "event_id").alias("o"), "action", "user_id", F.coalesce(made, "item_id").alias("item_id"), "track_id", "b", "local_ts", refused.alias("refused"))


def link_periods(t: Tables, asked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Periods in which users hold items, and the outcomes of the saves, removals and deletes that bound them.

    A link of type ``playlist`` comes from the stored table or a new playlist and ends at
    its holder's first removal or delete. All later links are saved ones, which
    saves and removals switch on and off.
    """
    made = asked.where("action = 'create_playlist'").select(*LINK, F.col("o").alias("begun"), F.lit("playlist").alias("type"), F.col("local_ts").alias("created_at"), _never().alias("last_played"))
    stored = t.playlist_user.select("user_id", F.col("playlist_id").alias("item_id"), F.lit(None).cast(made.schema["begun"].dataType).alias("begun"), "type", "created_at", "last_played")
    first = stored.unionByName(made)
    r = asked.where(F.col("action").isin("save_item", "remove_item", "delete_playlist"))
    r = r.join(first.select(*LINK, F.col("type").alias("first_type")), LINK, "left")
    owned = F.coalesce(F.col("first_type") == "playlist", F.lit(False))
    saves = F.col("action") == "save_item"
    cuts = r.where(owned & ~saves).groupBy(*LINK).agg(F.min("o").alias("cut"))
    r = r.join(cuts, LINK, "left")
    early = r.where(owned & (F.col("cut").isNull() | (F.col("o") <= F.col("cut")))).withColumn("outcome", F.when(saves, "conflict").otherwise(APPLIED))
    late = r.where(~owned | (F.col("o") > F.col("cut")))
    vain = late.where("action = 'delete_playlist'").withColumn("outcome", F.lit("not_found"))
    turns = previous(late.where("action <> 'delete_playlist'"), LINK, saves, "held")
    held = F.coalesce("held", F.col("first_type").isNotNull() & ~owned)
    turns = turns.withColumn("outcome", F.when(saves & held, "conflict").when(~saves & ~held, "not_found").otherwise(APPLIED)).drop("held")
    done = early.unionByName(vain).unionByName(turns).drop("cut", "first_type").checkpoint()
    applied = done.where(F.col("outcome") == APPLIED)
    ends = applied.where(~saves).groupBy(*LINK).agg(F.min("o").alias("ended"))
    following = applied.withColumn("ended", F.lead("o").over(Window.partitionBy(*LINK).orderBy("o")))
    saved = following.where(saves).select(*LINK, F.col("o").alias("begun"), F.col("b.type").alias("type"), F.col("local_ts").alias("created_at"), _never().alias("last_played"), "ended")
    return first.join(ends, LINK, "left").unionByName(saved).checkpoint(), done


def _last_before(times: str, o: str = "o") -> Column:
    """The latest of an array of times that lie before ``o``."""
    return F.array_max(F.filter(times, lambda x: x < F.col(o)))


def playlist_rows(t: Tables, asked: DataFrame, links: DataFrame, bounds: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The playlists table afterwards, the edits with their outcomes, and periods of playlists named as liked ones."""
    applied = bounds.where(F.col("outcome") == APPLIED)
    deletes = applied.where("action = 'delete_playlist'").groupBy("item_id").agg(F.collect_list("o").alias("deletes"))
    saves = applied.where("action = 'save_item'").select("item_id", "o", F.col("b.type").alias("type"))
    made = asked.where("action = 'create_playlist'").select(
        F.col("item_id").alias("id"), "b.name", F.coalesce("b.description", F.lit("")).alias("description"), "b.cover_image_url", F.col("o").alias("begun"))
    first = t.playlists.withColumn("begun", F.lit(None).cast(made.schema["begun"].dataType)).unionByName(made)
    # A save gives a missing playlist a row: one that never had any, or that a delete took.
    rowless = saves.join(first.select(F.col("id").alias("item_id"), F.lit(True).alias("original")), "item_id", "left").join(deletes, "item_id", "left")
    rowless = rowless.withColumn("gone", _last_before("deletes")).where(F.col("original").isNull() | F.col("gone").isNotNull())
    births = rowless.groupBy("item_id", "gone").agg(F.min("o").alias("begun"), F.min_by("type", "o").alias("type"))
    entry = births.select(
        F.col("item_id").alias("id"), F.concat(F.initcap("type"), F.lit(" Library Entry")).alias("name"),
        F.concat(F.lit("Library entry for "), F.col("type")).alias("description"), F.lit(None).cast("string").alias("cover_image_url"), "begun")
    rows = first.unionByName(entry).join(deletes.withColumnRenamed("item_id", "id"), "id", "left")
    after = F.array_min(F.filter("deletes", lambda x: F.col("begun").isNull() | (x > F.col("begun"))))
    rows = rows.withColumn("ended", after).drop("deletes").checkpoint()

    edits = asked.where("action = 'edit_playlist'")
    owned = links.where("type = 'playlist'").select(*LINK, F.struct("begun", "ended").alias("own"))
    edits = edits.join(owned, LINK, "left")
    there = edits.select("o", "item_id").join(rows.select(F.col("id").alias("item_id"), "begun", "ended"), "item_id")
    there = there.where(_within(F.col("begun"), F.col("ended"), F.col("o"))).select("o", F.struct("begun").alias("row"))
    edits = edits.join(there, "o", "left").withColumn(
        "outcome",
        F.when(F.col("own").isNull() | ~_within(F.col("own.begun"), F.col("own.ended"), F.col("o")), "forbidden")
        .when(F.col("row").isNull(), "not_found").when(F.col("b").isNull(), "invalid").otherwise(APPLIED),
    ).drop("own").checkpoint()
    changes = edits.where(F.col("outcome") == APPLIED)
    latest = changes.groupBy(F.col("item_id").alias("id"), F.col("row.begun").alias("_of")).agg(
        *[F.max_by(f"b.{c}", F.when(F.col(f"b.{c}").isNotNull(), F.col("o"))).alias(f"new_{c}") for c in DETAILS])
    last = rows.where("ended is null").join(latest.withColumnRenamed("id", "_id"), (F.col("id") == F.col("_id")) & F.col("begun").eqNullSafe(F.col("_of")), "left")
    playlists = last.select("id", *[F.coalesce(f"new_{c}", c).alias(c) for c in DETAILS])

    names = rows.select("id", "name", F.col("begun").alias("o"), F.col("ended").alias("row_ended"), "begun")
    renamed = changes.where("b.name is not null").select(F.col("item_id").alias("id"), F.col("b.name").alias("name"), "o", F.col("row.begun").alias("begun"))
    renamed = renamed.join(rows.select("id", "begun", F.col("ended").alias("row_ended")).withColumnRenamed("begun", "_b"), "id").where(F.col("begun").eqNullSafe(F.col("_b"))).drop("_b")
    named = names.unionByName(renamed).withColumn("next", F.lead("o").over(Window.partitionBy("id", "begun").orderBy(F.col("o").asc_nulls_first())))
    liked = named.where(F.col("name") == schemas.LIKED_SONGS).select(F.col("id").alias("item_id"), F.col("o").alias("named"), F.coalesce("next", "row_ended").alias("unnamed"))
    return playlists, edits.drop("row"), liked


def liked_targets(asked: DataFrame, links: DataFrame, liked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Likes and unlikes with the ``playlist_id`` they went to, and the liked playlists made for users without one."""
    rank = F.struct(F.col("created_at").isNull().alias("undated"), "created_at", F.col("item_id").alias("playlist_id"))
    held = links.join(liked, "item_id").select(
        "user_id", F.struct(rank.alias("rank"), F.greatest("begun", "named").alias("begun"), F.least("ended", "unnamed").alias("ended")).alias("period"))
    r = asked.where(F.col("action").isin("like", "unlike")).join(held.groupBy("user_id").agg(F.collect_list("period").alias("periods")), "user_id", "left")
    open_now = F.filter("periods", lambda p: _within(p.begun, p.ended, F.col("o")))
    r = r.withColumn("found", F.array_min(F.transform(open_now, lambda p: p["rank"]))).drop("periods").checkpoint()
    made = r.where("action = 'like' and found is null").groupBy("user_id").agg(F.min("o").alias("begun"), F.min_by("local_ts", "o").alias("created_at"))
    made = made.withColumn("item_id", uuid_from(F.lit("liked"), F.col("user_id")))
    own = F.when(F.col("begun") <= F.col("o"), F.col("own"))
    r = r.join(made.select("user_id", "begun", rank.alias("own")), "user_id", "left").withColumn("playlist_id", F.least("found", own)["playlist_id"])
    return r.drop("found", "begun", "own"), made


def playlist_track_rows(t: Tables, asks: DataFrame, deletes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The playlist_tracks table after adds and removals in turn, and their outcomes. A deleted playlist loses all tracks."""
    adds = F.col("action").isin("add_track", "like")
    stored = t.playlist_tracks.select(*TRACK, F.lit(True).alias("stored"))
    r = previous(asks, TRACK, F.struct("o", adds.alias("added")), "last").join(stored, TRACK, "left").join(deletes, "playlist_id", "left")
    cleared = _last_before("deletes")
    held = F.when(F.col("last").isNotNull() & (cleared.isNull() | (F.col("last.o") > cleared)), F.col("last.added")).otherwise(F.col("stored").isNotNull() & cleared.isNull())
    r = r.withColumn("outcome", F.when(adds & held, "conflict").when((F.col("action") == "remove_track") & ~held, "not_found").otherwise(APPLIED)).drop("last", "stored", "deletes").checkpoint()
    applied = F.col("outcome") == APPLIED
    last = r.groupBy(*TRACK).agg(
        F.max(F.when(adds & applied, F.col("o"))).alias("added"), F.max_by("local_ts", F.when(adds & applied, F.col("o"))).alias("date_added"),
        F.max(F.when(~adds & applied, F.col("o"))).alias("removed")).join(deletes, "playlist_id", "left")
    gone = F.greatest("removed", F.array_max("deletes"))
    new = last.where(F.col("added").isNotNull() & (gone.isNull() | (F.col("added") > gone))).select(*TRACK, "date_added")
    kept = t.playlist_tracks.join(deletes, "playlist_id", "left_anti").join(last.where("removed is not null"), TRACK, "left_anti")
    return kept.unionByName(new), r


def replay_library(t: Tables) -> ChangeResult:
    """Apply all requests about playlists, library items, likes and plays as if one after another.

    Outcomes are ``applied``, ``forbidden`` (unknown user, or a playlist or item that
    the user doesn't hold at that time), ``invalid``, ``not_found`` or ``conflict``.
    """
    checkpoint_dir(t.spark)
    every = library_requests(t).checkpoint()
    asked = every.where("refused is null")
    links, bounds = link_periods(t, asked)
    playlists, edits, liked = playlist_rows(t, asked, links, bounds)
    likes, made = liked_targets(asked, links, liked)

    deletes = bounds.where(f"action = 'delete_playlist' and outcome = '{APPLIED}'").groupBy(F.col("item_id").alias("playlist_id")).agg(F.collect_list("o").alias("deletes"))
    changes = asked.where(F.col("action").isin("add_track", "remove_track")).join(links.where("type = 'playlist'").select(*LINK, F.struct("begun", "ended").alias("own")), LINK, "left")
    may = F.coalesce(F.col("own").isNotNull() & _within(F.col("own.begun"), F.col("own.ended"), F.col("o")), F.lit(False))
    changes = changes.withColumn("may", may).drop("own").withColumn("playlist_id", F.col("item_id"))
    asks = changes.where("may").drop("may").unionByName(likes.where("playlist_id is not null"))
    tracks, settled = playlist_track_rows(t, asks, deletes)

    plays = asked.where("action = 'play'").select("event_id", "o", *LINK, "local_ts").join(links.select(*LINK, "begun", "ended", F.lit(True).alias("link")), LINK, "left")
    heard = F.coalesce(F.col("link") & _within(F.col("begun"), F.col("ended"), F.col("o")), F.lit(False))
    newest = plays.where(heard).groupBy(*LINK, F.col("begun").alias("_begun")).agg(F.max("local_ts").alias("played"))
    newest = newest.select(*[F.col(k).alias(f"_{k}") for k in LINK], "_begun", "played")
    same = [F.col("user_id") == F.col("_user_id"), F.col("item_id") == F.col("_item_id"), F.col("begun").eqNullSafe(F.col("_begun"))]
    held = links.where("ended is null").join(newest, same, "left").select(
        F.col("item_id").alias("playlist_id"), "user_id", "type", "created_at", F.greatest("last_played", "played").alias("last_played"))

    liked_links = made.select(F.col("item_id").alias("playlist_id"), "user_id", F.lit("playlist").alias("type"), "created_at", _never().alias("last_played"))
    liked_rows = made.select(
        F.col("item_id").alias("id"), F.lit(schemas.LIKED_SONGS).alias("name"), F.lit(schemas.LIKED_SONGS_DESCRIPTION).alias("description"), F.lit(schemas.DEFAULT_LIKED_COVER).alias("cover_image_url"))

    def told(df: DataFrame, outcome: Column) -> DataFrame:
        return df.select("event_id", outcome.alias("outcome"))

    outcome = F.col("outcome")
    outcomes = told(every.where("refused is not null"), F.col("refused"))
    for part in (
        told(asked.where("action = 'create_playlist'"), F.lit(APPLIED)), told(bounds, outcome), told(edits, outcome), told(settled, outcome),
        told(changes.where("not may"), F.lit("forbidden")), told(likes.where("playlist_id is null"), F.lit("not_found")),
        told(plays.groupBy("event_id").agg(F.max(heard).alias("heard")), F.when(F.col("heard"), APPLIED).otherwise("forbidden")),
    ):
        outcomes = outcomes.unionByName(part)
    actions = every.select("event_id", "action")
    return ChangeResult(
        outcomes.join(actions, "event_id").select("event_id", "action", "outcome"),
        {"playlists": playlists.unionByName(liked_rows), "playlist_user": held.unionByName(liked_links), "playlist_tracks": tracks},
    )
