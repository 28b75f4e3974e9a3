"""Learnt track lists against a plain Python version that scores every track for every user."""

import random
from collections import Counter

from trackframe.operators import recommender


def test_lists_hold_the_best_scores_of_all_tracks(spark):
    rng = random.Random(4)
    genre = {f"t{i:03}": rng.choice("abcd") for i in range(120)}
    genre["t000"] = ""
    pool = {track: rng.choice("xy") for track in genre}
    held = {f"u{i}": set(rng.choices(list(genre), [1 / (k + 1) for k in range(120)], k=rng.choice([1, 3, 12, 60]))) for i in range(25)}
    held["all"] = set(genre)
    pairs = spark.createDataFrame([(u, t) for u, own in held.items() for t in own], "user_id string, track_id string")
    tracks = spark.createDataFrame([(t, g, pool[t]) for t, g in genre.items()], "track_id string, genre string, pool string")
    found = {}
    for r in recommender.best_new_tracks(pairs, tracks, ("x", "y"), n=6).collect():
        found.setdefault((r.user_id, r.pool), {})[r["rank"]] = (r.track_id, r.score)

    holders = Counter({t: recommender.EXTRA_HOLDERS for t in genre})
    holders.update(t for own in held.values() for t in own)
    by_genre = Counter()
    for t, n in holders.items():
        by_genre[genre[t]] += n
    for user, own in held.items():
        mine = Counter(genre[t] for t in own)
        for p in "xy":
            scores = {t: holders[t] * (mine[genre[t]] / by_genre[genre[t]] + recommender.PRIOR / sum(holders.values())) / (len(own) + recommender.PRIOR)
                      for t in genre if t not in own and pool[t] == p}
            got = [found.get((user, p), {})[k] for k in sorted(found.get((user, p), {}))]
            best = sorted(scores.values(), reverse=True)[:6]
            assert len({t for t, _ in got}) == len(got) == len(best)
            for (track, score), expected in zip(got, best, strict=True):
                assert abs(score - expected) < 1e-9 and abs(scores[track] - expected) < 1e-9


def test_long_and_short_lists_agree(spark, monkeypatch):
    """Users are served alike from the lists kept in one row and from places looked up one by one."""
    held = spark.createDataFrame([(f"u{i}", f"t{(i * i + j) % 40:02}") for i in range(12) for j in range(i)], "user_id string, track_id string").distinct()
    tracks = spark.createDataFrame([(f"t{i:02}", "abc"[i % 3], "") for i in range(40)], "track_id string, genre string, pool string")
    found = []
    for length in (0, 8, 64):
        monkeypatch.setattr(recommender, "SHORT_LIST", length)
        found.append(sorted(map(tuple, recommender.best_new_tracks(held, tracks, n=5).collect())))
    assert found[0] == found[1] == found[2] and len(found[0]) == 11 * 5


def test_candidates_are_dealt_to_more_tasks_for_more_tracks(spark, monkeypatch):
    """Lists don't depend on how many tasks find their candidates."""
    held = spark.createDataFrame([(f"u{i}", f"t{(i * 7 + j) % 40:02}") for i in range(12) for j in range(i)], "user_id string, track_id string")
    tracks = spark.createDataFrame([(f"t{i:02}", "abc"[i % 3], "xy"[i % 2]) for i in range(40)], "track_id string, genre string, pool string")
    found = []
    for size in (10, 10_000):
        monkeypatch.setattr(recommender, "HELD_PER_TASK", size)
        found.append(sorted(map(tuple, recommender.best_new_tracks(held, tracks, ("x", "y"), n=5).collect())))
    assert found[0] == found[1] and len(found[0]) == 11 * 2 * 5
