"""A change job run twice, as after a lost executor or a retried job, writes
the same tables: new ids are hashed from request ids, never drawn at random."""

from __future__ import annotations

import tempfile

import pytest

from tests.compare import spark_rows
from trackframe.plans import changes

JOBS = {
    "register_users": ("users", "playlists", "playlist_user"),
    "create_playlists": ("playlists", "playlist_user"),
    "like_tracks": ("playlists", "playlist_user", "playlist_tracks"),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_rerun_writes_the_same_rows(spark, small_dir, name):
    job = getattr(changes, name)
    first = tempfile.mkdtemp(prefix="retry-a-")
    second = tempfile.mkdtemp(prefix="retry-b-")
    assert spark_rows(job(spark, small_dir, first)) == spark_rows(job(spark, small_dir, second))
    for table in JOBS[name]:
        a = spark.read.parquet(f"{first}/{table}.parquet")
        b = spark.read.parquet(f"{second}/{table}.parquet")
        assert spark_rows(a) == spark_rows(b)
