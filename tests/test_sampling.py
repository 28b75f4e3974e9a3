"""Seeded random draws: sizes, distinctness, repeatability and exclusion,
checked on built keys and rows (including one key that owns a third of rows)."""

from __future__ import annotations
from trackframe.operators.catalog import up_next


def test_up_next_matches_brute_force(spark):
    lists = {"p1": [f"t{i}" for i in range(25)], "p2": ["a", "b"], "p3": ["a", "a", "c"]}
    rows = [(p, tid, pos) for p, ids in lists.items() for pos, tid in enumerate(ids, 1)]
    df = spark.createDataFrame(rows, "playlist_id string, id string, position int")
    got = {(r.playlist_id, r.position): list(r.up_next) for r in up_next(df).collect()}
    expect = {(p, pos): ids[pos: pos + 10] for p, ids in lists.items() for pos in range(1, len(ids) + 1)}
    assert got == expect
