"""Column functions on edge values built in the test."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from trackframe.functions import columns as C


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).collect()[0].r


def test_format_duration(spark):
    assert one(spark, C.format_duration, 3_600_000, "int") == "60:00"
    assert one(spark, C.format_duration, 59_999, "int") == "0:59"
    assert one(spark, C.format_duration, 61_000, "int") == "1:01"
    assert one(spark, C.format_duration, None, "int") is None


def test_iso_timestamp(spark):
    whole = datetime.datetime(2024, 1, 5, 7, 8, 9)
    assert one(spark, C.iso_timestamp, whole, "timestamp_ntz") == "2024-01-05T07:08:09"
    frac = datetime.datetime(2024, 1, 5, 7, 8, 9, 120)
    assert one(spark, C.iso_timestamp, frac, "timestamp_ntz") == "2024-01-05T07:08:09.000120"
    assert one(spark, C.iso_timestamp, None, "timestamp_ntz") is None


def test_parse_roles(spark):
    assert list(one(spark, C.parse_roles, None, "string")) == ["user"]
    assert list(one(spark, C.parse_roles, "", "string")) == ["user"]
    assert list(one(spark, C.parse_roles, "user, admin", "string")) == ["user", " admin"]


def test_safe_filename(spark):
    assert one(spark, C.safe_filename, "  Hey/You! (Live)  ", "string") == "HeyYou Live"
    assert one(spark, C.safe_filename, "???", "string") == "track"


def test_media_key_lower_cases_the_title(spark):
    key = one(spark, C.media_key, "Hey You", "string")
    assert key == "tracks/hey you.mp3"


def test_date_label(spark):
    ts = datetime.datetime(2024, 1, 5, 12, 0, 0)
    assert one(spark, C.date_label, ts, "timestamp_ntz") == "Jan 5, 2024"
