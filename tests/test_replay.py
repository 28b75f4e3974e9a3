"""The set-wise replay against a plain loop that applies one request after another.

Many small worlds of users and playlists, which never meet, share one log, so that one run covers
many orders of events. All names and events are made up.
"""

from __future__ import annotations

import datetime as dt
import json
import random

from trackframe import schemas
from trackframe.operators import replay
from trackframe.sources.tables import Tables

T0 = dt.datetime(2024, 1, 1)
ACTIONS = ["edit_playlist", "delete_playlist", "add_track", "add_track", "remove_track", "save_item", "save_item", "remove_item", "like", "like", "unlike", "play", "create_playlist"]


def table(spark, name, rows):
    schema = schemas.schema_of(name)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def world(rng, w):
    """Tables of one world, and its requests without times."""
    names = [schemas.LIKED_SONGS, schemas.LIKED_SONGS, "Mine", "Other"]
    playlists = [{"id": f"{w}p{i}", "name": rng.choice(names), "description": "d"} for i in range(4)]
    links = {}
    for i in range(5):
        for u in "ab":
            if rng.random() < 0.5:
                links[f"{w}p{i}", w + u] = {"type": "playlist", "created_at": rng.choice([None, T0 + dt.timedelta(days=i)])}
    if rng.random() < 0.5:
        links[f"{w}album", f"{w}a"] = {"type": "single", "created_at": T0}
    tracks = [{"playlist_id": f"{w}p{i}", "track_id": x, "date_added": T0} for i in range(4) for x in "xy" if rng.random() < 0.5]
    log = []
    for _ in range(rng.randrange(5, 45)):
        body = {"name": rng.choice([None, schemas.LIKED_SONGS, "New"]), "description": rng.choice([None, "", "e"]), "type": rng.choice(["artist", "single", "other"])}
        log.append({
            "user_id": rng.choice([f"{w}a", f"{w}a", f"{w}b", "nobody"]), "action": rng.choice(ACTIONS), "track_id": rng.choice(["x", "y", "z", None]),
            "item_id": w + rng.choice(["p0", "p1", "p2", "p3", "p4", "album"]), "body": rng.choice([json.dumps(body)] * 9 + ["{broken"])})
    stored_links = [{"playlist_id": p, "user_id": u} | v for (p, u), v in links.items()]
    return playlists, stored_links, tracks, log


def step(e, users, playlists, links, tracks, new_ids):
    """Apply one event to dicts of rows; returns its outcome."""
    user, item, track, action = e["user_id"], e["item_id"], e["track_id"], e["action"]
    at = e["ts"] + dt.timedelta(hours=7)
    try:
        body = json.loads(e["body"])
    except ValueError:
        body = None
    if user not in users:
        return "forbidden"
    link = links.get((item, user))
    owner = link and link["type"] == "playlist"
    if action == "create_playlist":
        if not body or body["name"] is None:
            return "invalid"
        new = new_ids["playlist", e["event_id"]]
        playlists[new] = [body["name"], body["description"] or "", None]
        links[new, user] = {"type": "playlist", "created_at": at, "last_played": None}
    elif action == "edit_playlist":
        if not owner:
            return "forbidden"
        if item not in playlists:
            return "not_found"
        if body is None:
            return "invalid"
        playlists[item] = [old if new is None else new for old, new in zip(playlists[item], [body["name"], body["description"], None], strict=True)]
    elif action == "delete_playlist":
        if not owner:
            return "not_found"
        playlists.pop(item, None)
        del links[item, user]
        for key in [k for k in tracks if k[0] == item]:
            del tracks[key]
    elif action in ("add_track", "remove_track"):
        if action == "add_track" and track is None:
            return "invalid"
        if not owner:
            return "forbidden"
        if action == "add_track":
            if (item, track) in tracks:
                return "conflict"
            tracks[item, track] = at
        elif tracks.pop((item, track), None) is None:
            return "not_found"
    elif action == "save_item":
        if not body or body["type"] not in ("artist", "single"):
            return "invalid"
        if link:
            return "conflict"
        links[item, user] = {"type": body["type"], "created_at": at, "last_played": None}
        playlists.setdefault(item, [f"{body['type'].title()} Library Entry", f"Library entry for {body['type']}", None])
    elif action == "remove_item":
        if not link:
            return "not_found"
        del links[item, user]
    elif action in ("like", "unlike"):
        if action == "like" and track is None:
            return "invalid"
        own = [(v["created_at"] is None, v["created_at"] or T0, p) for (p, u), v in links.items() if u == user and p in playlists and playlists[p][0] == schemas.LIKED_SONGS]
        if not own and action == "unlike":
            return "not_found"
        if not own:
            new = new_ids["liked", user]
            playlists[new] = [schemas.LIKED_SONGS, schemas.LIKED_SONGS_DESCRIPTION, schemas.DEFAULT_LIKED_COVER]
            links[new, user] = {"type": "playlist", "created_at": at, "last_played": None}
            own = [(False, at, new)]
        target = min(own)[2]
        if action == "like" and (target, track) in tracks:
            return "conflict"
        if action == "like":
            tracks[target, track] = at
        else:
            tracks.pop((target, track), None)
    elif action == "play":
        if not link:
            return "forbidden"
        link["last_played"] = max(link.get("last_played") or at, at)
    return "applied"


def test_replay_equals_one_request_after_another(spark):
    from pyspark.sql import functions as F

    from trackframe.functions.columns import uuid_from

    rng = random.Random(11)
    worlds = [world(rng, f"w{i:03d}") for i in range(150)]
    playlists, stored_links, tracks, _ = ([r for w in worlds for r in w[k]] for k in range(4))
    log = [e for w in worlds for e in w[3]]
    for i, e in enumerate(log):
        e |= {"event_id": i, "ts": T0 + dt.timedelta(days=10, hours=3 * i), "received_at": T0}
    users = [f"w{i:03d}{u}" for i in range(150) for u in "ab"]
    keys = spark.createDataFrame([("playlist", str(i)) for i in range(len(log))] + [("liked", u) for u in users], "kind string, of string")
    ids = {(r.kind, int(r.of) if r.kind == "playlist" else r.of): r.id for r in keys.select("kind", "of", uuid_from(F.col("kind"), F.col("of")).alias("id")).collect()}

    t = Tables(
        spark, app_events=table(spark, "app_events", rng.sample(log + log[:50], len(log) + 50)), playlists=table(spark, "playlists", playlists),
        playlist_user=table(spark, "playlist_user", stored_links), playlist_tracks=table(spark, "playlist_tracks", tracks),
        users=table(spark, "users", [{"id": u, "username": u, "email": u, "hashed_password": "x", "birthdate": T0.date(), "roles": "user"} for u in users]))
    found = replay.replay_library(t)

    rows = {p["id"]: [p["name"], p["description"], None] for p in playlists}
    links = {(x["playlist_id"], x["user_id"]): {"type": x["type"], "created_at": x["created_at"], "last_played": None} for x in stored_links}
    listed = {(x["playlist_id"], x["track_id"]): x["date_added"] for x in tracks}
    outcomes = {e["event_id"]: (e["action"], step(e, set(users), rows, links, listed, ids)) for e in log}

    assert {r.event_id: (r.action, r.outcome) for r in found.outcomes.collect()} == outcomes
    assert found.outcomes.count() == len(log)
    assert sorted(map(tuple, found.tables["playlist_tracks"].collect())) == sorted((*k, v) for k, v in listed.items())
    assert {(r.playlist_id, r.user_id): (r.type, r.created_at, r.last_played) for r in found.tables["playlist_user"].collect()} == {k: tuple(v.values()) for k, v in links.items()}
    assert {r.id: [r.name, r.description, r.cover_image_url] for r in found.tables["playlists"].collect()} == rows
    assert found.tables["playlists"].count() == len(rows)
