"""The tables that change jobs and audits write, on rows built here."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from trackframe import schemas
from trackframe.functions.columns import parse_mood_reply
from trackframe.operators import admin, changes
from trackframe.plans import library
from trackframe.session import input_mark, resume_dir
from trackframe.sources.tables import Tables

T0 = dt.datetime(2024, 1, 1)


def table(spark, name, *rows):
    """A stored table of the given rows; columns they leave out are null."""
    schema = schemas.schema_of(name)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def user(i, **more):
    return {"id": i, "username": i, "email": f"{i}@example.org", "hashed_password": "x", "birthdate": dt.date(2000, 1, 1), "roles": "user"} | more


def events(spark, *asked):
    return table(spark, "app_events", *[
        {"event_id": i, "ts": T0 + dt.timedelta(minutes=i), "received_at": T0, "user_id": u, "action": a, "track_id": x} for i, (u, a, x) in enumerate(asked)])


@pytest.fixture
def shared(spark):
    """Two users who hold one liked playlist."""
    return {
        "users": table(spark, "users", user("a"), user("b")),
        "playlists": table(spark, "playlists", {"id": "p", "name": schemas.LIKED_SONGS}),
        "playlist_user": table(spark, "playlist_user", *[{"playlist_id": "p", "user_id": u, "type": "playlist", "created_at": T0} for u in "ab"]),
        "playlist_tracks": table(spark, "playlist_tracks", {"playlist_id": "p", "track_id": "old"}),
    }


def test_likes_of_a_shared_playlist_give_one_row(spark, shared):
    log = events(spark, ("a", "like", "t"), ("b", "like", "t"), ("b", "like", "old"))
    result = changes.like_tracks(Tables(spark, app_events=log, **shared))
    assert sorted(map(tuple, result.outcomes.collect())) == [(0, "applied"), (1, "conflict"), (2, "conflict")]
    assert sorted(r.track_id for r in result.tables["playlist_tracks"].collect()) == ["old", "t"]


def test_toggles_of_a_shared_playlist_apply_in_order(spark, shared):
    log = events(spark, ("a", "like", "t"), ("b", "like", "t"), ("a", "like", "u"), ("b", "unlike", "u"), ("b", "unlike", "old"), ("a", "like", "old"))
    result = changes.toggle_likes(Tables(spark, app_events=log, **shared))
    assert sorted(r.track_id for r in result.tables["playlist_tracks"].collect()) == ["old", "t"]


def updates(spark, *rows):
    return spark.createDataFrame([(i, T0 + dt.timedelta(minutes=i), v) for i, v in enumerate(rows)], "request_id long, ts timestamp, values map<string,string>")


def test_an_email_set_to_null_is_free_again(spark):
    t = Tables(spark, users=table(spark, "users", user("a"), user("b")))
    asked = updates(spark, {"id": "b", "email": "a@example.org"}, {"id": "a", "email": None}, {"id": "b", "email": "a@example.org"})
    result = changes.update_rows(t, "users", asked)
    assert [r.outcome for r in result.outcomes.orderBy("request_id").collect()] == ["conflict", "applied", "applied"]
    assert {r.id: r.email for r in result.tables["users"].collect()} == {"a": None, "b": "a@example.org"}


def test_a_table_of_keys_alone_has_nothing_to_update(spark):
    t = Tables(spark, album_artists=table(spark, "album_artists", {"album_id": "x", "artist_id": "y"}))
    result = changes.update_rows(t, "album_artists", updates(spark, {"album_id": "x", "artist_id": "y"}))
    assert [r.outcome for r in result.outcomes.collect()] == ["invalid"]


def test_long_chains_of_email_claims_settle(spark):
    # Each user takes the address that the one before gave up a moment ago.
    n = 8
    holders = spark.createDataFrame([(str(i), f"e{i}") for i in range(n)], "owner string, value string")
    claims = [(0, "0", "free")] + [(i, str(i), f"e{i - 1}") for i in range(1, n)]
    df = spark.createDataFrame(claims, "rid long, owner string, value string").withColumn("o", F.struct("rid"))
    assert all(r.ok for r in changes.settle_unique_claims(df, holders).collect())


def test_a_chain_of_a_thousand_claims_settles_in_few_jobs(spark):
    n = 1000
    holders = spark.createDataFrame([(str(i), f"e{i}") for i in range(n)], "owner string, value string")
    # Everyone asks for the next one's address, which is given up just before, but for one link that breaks the chain.
    claims = [(0, "0", "free")] + [(i, str(i), f"e{i - 1}") for i in range(1, n) if i != 600]
    df = spark.createDataFrame(claims, "rid long, owner string, value string").withColumn("o", F.struct("rid"))
    spark.sparkContext.setJobGroup("chain", "e-mail claims")
    failed = {r.rid for r in changes.settle_unique_claims(df, holders).where("not ok").collect()}
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("chain"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert failed == set(range(601, n)) and jobs < 400


def test_linked_claims_in_no_order_settle_in_rounds(spark, monkeypatch):
    """Everyone asks for the next one's address at some time, so all claims are linked, but few depend on many others."""
    n, rng = 2000, random.Random(5)
    turn = rng.sample(range(n), n)
    holders = spark.createDataFrame([(i, f"e{i}") for i in range(n + 1)], "owner long, value string")
    df = spark.createDataFrame([(i, i, f"e{i + 1}", turn[i]) for i in range(n)], "rid long, owner long, value string, at long").select("rid", "owner", "value", F.struct("at").alias("o"))
    monkeypatch.setattr(changes, "settle_groups", None)
    value, want = {i: f"e{i}" for i in range(n + 1)}, set()
    for i in sorted(range(n), key=turn.__getitem__):
        if value[i + 1] != f"e{i + 1}":
            value[i] = f"e{i + 1}"
            want.add(i)
    assert {r.rid for r in changes.settle_unique_claims(df, holders).where("ok").collect()} == want


def test_groups_settle_as_rounds_do(spark, monkeypatch):
    rng = random.Random(2)
    people = [f"u{i}" for i in range(12)]
    holders = spark.createDataFrame([(u, f"e{i}") for i, u in enumerate(people)], "owner string, value string")
    claims = [(i, rng.choice(people), rng.choice([None, *[f"e{k}" for k in range(16)]]), rng.random() < 0.5) for i in range(80)]
    df = spark.createDataFrame(claims, "rid long, owner string, value string, sets boolean").withColumn("o", F.struct("rid"))
    found = []
    for rounds in (1, 80):
        monkeypatch.setattr(changes, "CLAIM_ROUNDS", rounds)
        found.append(sorted(map(tuple, changes.settle_unique_claims(df, holders).collect())))
    value, want = {u: f"e{i}" for i, u in enumerate(people)}, []
    for rid, owner, email, sets in claims:
        ok = email is None or all(v != email for u, v in value.items() if u != owner)
        if ok and (email is not None or sets):
            value[owner] = email
        want.append((rid, ok))
    assert found == [want, want]


def test_administrators_are_created_with_the_given_fields(spark):
    t = Tables(spark, users=table(spark, "users", user("a"), user("b", roles="Admin"), user("c", roles="")))
    asked = [(1, "a@example.org", None, None, None), (2, "b", None, None, None), (3, "c", None, None, None), (4, "new", "hash", "1990-02-03", "f"), (5, "bare", None, None, None), (6, "a", "x", None, None)]
    ids = spark.createDataFrame(asked, "pos int, identifier string, hashed_password string, birthdate string, gender string")
    result = changes.ensure_admins(t, ids)
    assert {r.identifier: (r.outcome, r.roles) for r in result.outcomes.collect()} == {
        "a@example.org": ("promoted", "user,admin"), "a": ("unchanged", "user,admin"), "b": ("unchanged", "Admin"), "c": ("promoted", "admin"), "new": ("created", "admin"), "bare": ("created", "admin")}
    users = {r.username: r for r in result.tables["users"].collect()}
    assert len(users) == 5 and (users["new"].hashed_password, users["new"].birthdate, users["new"].gender) == ("hash", dt.date(1990, 2, 3), "f")
    assert all(users["bare"][c] is not None for c in schemas.NOT_NULL["users"])


def test_many_claims_on_one_email_have_one_winner(spark):
    claims = [(i, f"u{i}", "wanted") for i in range(200)]
    df = spark.createDataFrame(claims, "rid long, owner string, value string").withColumn("o", F.struct("rid"))
    holders = spark.createDataFrame([("u7", "mine"), ("u9", None)], "owner string, value string")
    assert [r.rid for r in changes.settle_unique_claims(df, holders).where("ok").collect()] == [0]


def test_tracks_and_items_removed_and_added_again_stay(spark):
    asked = [
        ("add_track", "new"), ("remove_track", "old"), ("add_track", "old"), ("add_track", "old"), ("add_track", "brief"), ("remove_track", "brief"),
        ("remove_track", "none"), ("remove_item", "album"), ("save_item", "album"), ("save_item", "single"), ("remove_item", "single")]
    log = table(spark, "app_events", *[{
        "event_id": i, "ts": T0 + dt.timedelta(minutes=i), "received_at": T0, "user_id": "a", "action": action,
        "item_id": "p" if "track" in action else x, "track_id": x if "track" in action else None, "body": '{"type": "single"}'} for i, (action, x) in enumerate(asked)])
    t = Tables(
        spark, app_events=log, users=table(spark, "users", user("a")), playlists=table(spark, "playlists", {"id": "p", "name": "Mine"}),
        playlist_user=table(spark, "playlist_user", *[{"playlist_id": i, "user_id": "a", "type": k, "created_at": T0} for i, k in (("p", "playlist"), ("album", "composite"))]),
        playlist_tracks=table(spark, "playlist_tracks", {"playlist_id": "p", "track_id": "old", "date_added": T0}, {"playlist_id": "p", "track_id": "calm", "date_added": T0}))
    tracks, items = changes.change_playlist_tracks(t), changes.change_library(t)
    outcomes = dict(map(tuple, tracks.outcomes.union(items.outcomes).collect()))
    assert [outcomes[i] for i in range(len(asked))] == ["applied"] * 3 + ["conflict"] + ["applied"] * 2 + ["not_found"] + ["applied"] * 4
    found = {r.track_id: r.date_added > T0 for r in tracks.tables["playlist_tracks"].collect()}
    assert found == {"new": True, "old": True, "calm": False}
    assert {r.playlist_id: r.type for r in items.tables["playlist_user"].collect()} == {"p": "playlist", "album": "single"}


def test_a_repeated_key_rejects_every_row_of_it(spark):
    rows = table(spark, "users", user("a"), user("a", username=None, email="z"), user("b"))
    clean, rejected = admin.split_valid(rows, "users")
    assert [r.id for r in clean.collect()] == ["b"]
    assert sorted(r.reason for r in rejected.collect()) == ["duplicate_key", "null_required"]


def test_overview_reports_a_corrupt_file(spark, tmp_path):
    for name in ("albums", "artists"):
        table(spark, name, {"id": "x"}).write.parquet(str(tmp_path / f"{name}.parquet"))
    part = next((tmp_path / "albums.parquet").glob("part-*"))
    part.write_bytes(part.read_bytes()[:40] + b"broken")  # damaged on purpose
    found = {r.table_name: r for r in admin.table_overview(Tables(spark, str(tmp_path)), ("albums", "artists")).collect()}
    assert found["artists"].row_count == 1 and found["albums"].row_count is None and found["albums"].error


def test_checks_write_accepted_and_rejected_rows(spark, small_dir, tmp_path):
    for job, verdict in ((library.clean_app_events, "status"), (library.validate_users, "reason")):
        out = str(tmp_path / verdict)
        every = job(spark, small_dir, out)
        good, bad = (spark.read.parquet(f"{out}/{n}.parquet") for n in ("accepted", "rejected"))
        assert good.count() + bad.count() == every.count() and bad.count() > 0
        assert bad.where(F.col(verdict).isNull()).isEmpty() and verdict not in good.columns


def test_replies_with_text_after_the_object_have_no_mood(spark):
    # Made-up model replies.
    texts = ['{"intro": "Hi", "mood": "sad"}', '```json\n{"mood": "sad"}\n```', '{"mood": "sad"} hope this helps', "sad", None, '[{"mood": "sad"}]']
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_mood_reply(F.col("t")).alias("r"))
    assert [r.r.mood for r in df.collect()] == ["sad", "sad", None, None, None, None]


def test_runs_of_a_job_keep_their_results(spark, small_dir, mid_dir):
    first = library.validate_users(spark, small_dir)
    n = first.count()
    assert library.validate_users(spark, mid_dir).count() > n == first.count()


def test_restart_state_is_found_again_and_marks_its_input(spark, tmp_path):
    assert resume_dir(spark, "job", "/data") == resume_dir(spark, "job", "/data")
    spark.range(5).write.parquet(str(tmp_path / "t"))
    mark = input_mark(spark, str(tmp_path / "t"))
    assert mark == input_mark(spark, str(tmp_path / "t"))
    spark.range(5).write.mode("append").parquet(str(tmp_path / "t"))
    assert mark != input_mark(spark, str(tmp_path / "t"))


def test_track_numbers_have_no_gaps(spark, small_dir):
    from trackframe.plans import catalog

    lists = catalog.number_tracks(spark, small_dir).groupBy("kind", "parent_id").agg(F.count("*").alias("n"), F.countDistinct("position").alias("d"), F.min("position").alias("a"), F.max("position").alias("z"))
    assert lists.where("a <> 1 or z <> n or d <> n").isEmpty() and lists.select("kind").distinct().count() == 3
