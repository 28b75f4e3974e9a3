"""Library, user and column jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackframe.operators import columns_jobs as cj
from trackframe.operators import events as ev
from trackframe.operators import library as lib
from trackframe.operators import pages
from trackframe.session import work_dir
from trackframe.sources.tables import Ids, Tables


def user_library(spark: SparkSession, data_dir: str, ids: Ids = None) -> DataFrame:
    """Every user's library items with resolved name, cover and description."""
    return lib.user_library(Tables(spark, data_dir), ids=ids)


def library_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Library items with owner text and default covers, as the sidebar shows them."""
    return lib.library_display(Tables(spark, data_dir))


def custom_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's own playlists other than Liked Songs."""
    return lib.custom_playlists(lib.user_library(Tables(spark, data_dir)))


def library_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Libraries split into playlists, albums and artists."""
    return lib.library_sections(lib.user_library(Tables(spark, data_dir)))


def sort_library(spark: SparkSession, data_dir: str, by: str = "created_at") -> DataFrame:
    """Every user's library numbered newest added first."""
    return lib.sort_library(lib.user_library(Tables(spark, data_dir)), by)


def filter_library(spark: SparkSession, data_dir: str, term: str = "song", kind: str | None = None) -> DataFrame:
    """Library items whose name contains a term (default ``song``)."""
    return lib.filter_library(lib.user_library(Tables(spark, data_dir)), term, kind)


def liked_track_ids(spark: SparkSession, data_dir: str, ids: Ids = None) -> DataFrame:
    """Raw liked track ids per user."""
    return lib.liked_track_ids(Tables(spark, data_dir), ids=ids)


def liked_tracks(spark: SparkSession, data_dir: str, ids: Ids = None) -> DataFrame:
    """Every user's liked tracks as cards."""
    return lib.liked_tracks(Tables(spark, data_dir), ids=ids)


def liked_playlist(spark: SparkSession, data_dir: str, ids: Ids = None) -> DataFrame:
    """The playlist each user's likes are written to."""
    return lib.liked_playlist(Tables(spark, data_dir), ids=ids)


def flag_liked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liked flags of the tracks of every held playlist."""
    return lib.flag_liked(Tables(spark, data_dir))


def flag_in_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each item a user tried to save is already in their library."""
    return lib.flag_in_library(Tables(spark, data_dir))


def owned_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Playlist change requests with an ownership flag."""
    return lib.owned_requests(Tables(spark, data_dir))


def answer_page_requests(spark: SparkSession, data_dir: str, requests: DataFrame | None = None) -> DataFrame:
    """Rows of the requested pages only; by default those opened in the log's last seven days."""
    return pages.answer_page_requests(Tables(spark, data_dir), requests)


def user_profile(spark: SparkSession, data_dir: str, ids: Ids = None) -> DataFrame:
    """Public profile of every user."""
    return lib.user_profile(Tables(spark, data_dir), ids=ids)


def users_with_role(spark: SparkSession, data_dir: str, role: str = "admin") -> DataFrame:
    """Users holding a role (default ``admin``)."""
    return lib.users_with_role(Tables(spark, data_dir), role)


def parse_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's parsed role list."""
    return lib.parse_roles_of(Tables(spark, data_dir))


def resolve_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged sign-up identifiers resolved to user ids."""
    return lib.resolve_users(Tables(spark, data_dir))


def _split(checked: DataFrame, verdict: str, good: Column, name: str, out_dir: str | None) -> DataFrame:
    """Write accepted rows and, with their verdict, rejected ones; return all as written."""
    spark = checked.sparkSession
    out = out_dir or work_dir(spark, name, fresh=True)
    checked.write.parquet(f"{out}/checked.parquet")
    rows = spark.read.schema(checked.schema).parquet(f"{out}/checked.parquet")
    rows.where(good).drop(verdict).write.parquet(f"{out}/accepted.parquet")
    rows.where(~good).write.parquet(f"{out}/rejected.parquet")
    return rows


def validate_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sign-up payloads with a rejection reason (null when valid); writes valid and rejected rows."""
    v = ev.validate_users(Tables(spark, data_dir).app_events)
    v = v.select("event_id", "username", "email", "birthdate", "gender", "reason")
    return _split(v, "reason", F.col("reason").isNull(), "validate_users", out_dir)


def clean_app_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct events with a usability status; writes clean and quarantined events."""
    checked = ev.clean_app_events(Tables(spark, data_dir).app_events)
    return _split(checked, "status", F.col("status") == "ok", "clean_app_events", out_dir)


def local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bangkok wall time of every event instant."""
    return ev.local_time(Tables(spark, data_dir).app_events)


def format_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display duration of every credit row."""
    return cj.format_durations(Tables(spark, data_dir))


def iso_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO text of every playlist track's added time."""
    return cj.iso_timestamps(Tables(spark, data_dir))


def media_key(spark: SparkSession, data_dir: str, prefix: str = "tracks") -> DataFrame:
    """Audio object key of every track."""
    return cj.media_keys(Tables(spark, data_dir), prefix)


def safe_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safe staging file name of every track."""
    return cj.safe_filenames(Tables(spark, data_dir))


def date_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short date label of every library item."""
    return cj.date_labels(Tables(spark, data_dir))
