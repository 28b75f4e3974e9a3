"""Catalog jobs over a folder of tables: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackframe.operators import catalog
from trackframe.operators.cards import catalog_cards
from trackframe.sources.tables import Ids, Tables


def track_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """One display card per track for the whole catalog."""
    return catalog_cards(Tables(spark, data_dir))


def playlist_songs(spark: SparkSession, data_dir: str, ids: Ids = None) -> DataFrame:
    """Track cards of every held playlist with ISO date added and position."""
    return catalog.playlist_songs(Tables(spark, data_dir), ids=ids)


def album_songs(spark: SparkSession, data_dir: str, ids: Ids = None) -> DataFrame:
    """Track cards of every album in track-id order."""
    return catalog.album_songs(Tables(spark, data_dir), ids=ids)


def artist_songs(spark: SparkSession, data_dir: str, ids: Ids = None) -> DataFrame:
    """For every credited artist, full cards of the tracks crediting them."""
    return catalog.artist_songs(Tables(spark, data_dir), ids=ids)


def album_info(spark: SparkSession, data_dir: str, ids: Ids = None) -> DataFrame:
    """Album card of every album with at least one joinable artist."""
    return catalog.album_info(Tables(spark, data_dir), ids=ids)


def artist_info(spark: SparkSession, data_dir: str, ids: Ids = None) -> DataFrame:
    """Artist card of every artist."""
    return catalog.artist_info(Tables(spark, data_dir), ids=ids)


def album_kind(spark: SparkSession, data_dir: str, ids: Ids = None) -> DataFrame:
    """Single or composite label of every album by its joined artist count."""
    return catalog.album_kind(Tables(spark, data_dir), ids=ids)


def song_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card counts per playlist, album and artist."""
    return catalog.song_counts(Tables(spark, data_dir))


def playlist_info(spark: SparkSession, data_dir: str, ids: Ids = None) -> DataFrame:
    """Header of every held playlist from its earliest holder."""
    return catalog.playlist_info(Tables(spark, data_dir), ids=ids)


def split_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional (id, name) pairs of every card, as the client splits them."""
    return catalog.split_credits(catalog_cards(Tables(spark, data_dir)))


def up_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next ten tracks after every position of every playlist."""
    return catalog.up_next(catalog.playlist_songs(Tables(spark, data_dir)))


def track_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The denormalised 20-column track dataset."""
    return catalog.track_dataset(Tables(spark, data_dir))


def number_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every track in every list."""
    return catalog.number_tracks(Tables(spark, data_dir))
