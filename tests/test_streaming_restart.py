"""Streaming jobs resume from their checkpoint: a second run over the same log
and folder adds nothing, and a fresh folder gives the same state."""

from __future__ import annotations

import tempfile

import pandas as pd
import pytest

from tests.compare import spark_rows
from trackframe.plans import streaming


@pytest.mark.parametrize("name", ["stream_likes", "stream_last_played"])
def test_restart_gives_the_same_state(spark, small_dir, name):
    job = getattr(streaming, name)
    folder = tempfile.mkdtemp(prefix="stream-")
    first = spark_rows(job(spark, small_dir, folder))
    again = spark_rows(job(spark, small_dir, folder))
    fresh = spark_rows(job(spark, small_dir, tempfile.mkdtemp(prefix="stream-")))
    assert first == again == fresh
    assert len(first[1]) > 0


@pytest.mark.parametrize("name", ["stream_likes", "stream_last_played"])
def test_changed_logs_give_the_batch_result(spark, small_dir, tmp_path, name):
    """A log that grows by a file, stays as it is, and has a file replaced by a longer one."""
    job, out, log = getattr(streaming, name), str(tmp_path / "state"), tmp_path / "data" / "app_events.parquet"
    events = spark.read.parquet(f"{small_dir}/app_events.parquet")
    spark.read.parquet(f"{small_dir}/playlist_user.parquet").write.parquet(str(tmp_path / "data" / "playlist_user.parquet"))
    log.mkdir()
    parts = [events.where(f"event_id % 3 = {k}").toPandas() for k in range(3)]

    def batches():
        found = [p for folder in (tmp_path / "state").glob("generation=*/updates/batch=*") for p in folder.glob("*.parquet")]
        return len(found)

    def check(expected_events):
        columns, rows = spark_rows(job(spark, str(tmp_path / "data"), out))
        folder = tempfile.mkdtemp(prefix="stream-")
        assert (columns, rows) == spark_rows(job(spark, str(tmp_path / "data"), folder)) and len(rows) > expected_events
        return len(rows)

    def write(name, frame):
        frame.to_parquet(log / name, coerce_timestamps="us", allow_truncated_timestamps=True)

    write("a.parquet", parts[0])
    first = check(0)
    write("b.parquet", parts[1])
    second = check(first)
    seen = batches()
    assert check(second - 1) == second and batches() == seen
    write("a.parquet", pd.concat([parts[0], parts[2]]))
    columns, rows = spark_rows(job(spark, str(tmp_path / "data"), out))
    assert (columns, rows) == spark_rows(job(spark, small_dir, tempfile.mkdtemp(prefix="stream-"))) and len(rows) > second
