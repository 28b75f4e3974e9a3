"""Declared schemas of the stored, warehouse and event tables.

Each stored table carries its primary key and NOT NULL columns.  Keys are
also written into ``StructField.metadata`` (``{"primary_key": True}``) so a
schema alone is enough to describe a table.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
D = T.DoubleType()
B = T.BooleanType()
NTZ = T.TimestampNTZType()
TS = T.TimestampType()


def _fields(cols, key=()):
    return [
        T.StructField(name, dtype, True, {"primary_key": True} if name in key else {})
        for name, dtype in cols
    ]


# Stored tables, in the order the admin console lists them.
STORED_TABLES = (
    "songs",
    "artists",
    "albums",
    "album_artists",
    "users",
    "playlists",
    "playlist_tracks",
    "playlist_user",
)

PRIMARY_KEYS = {
    "songs": ("track_id", "artist_id"),
    "artists": ("id",),
    "albums": ("id",),
    "album_artists": ("album_id", "artist_id"),
    "users": ("id",),
    "playlists": ("id",),
    "playlist_tracks": ("playlist_id", "track_id"),
    "playlist_user": ("playlist_id", "user_id"),
}

# Columns that must be unique on their own besides the key.
UNIQUE_COLUMNS = {"users": ("email",)}

# NOT NULL columns other than key columns.
NOT_NULL = {
    "users": ("username", "email", "hashed_password", "birthdate", "roles"),
    "playlists": ("name",),
    "playlist_user": ("type",),
}

_COLUMNS = {
    "songs": [
        ("track_id", S), ("track_name", S), ("popularity", I), ("duration_ms", I),
        ("explicit", B), ("danceability", D), ("energy", D), ("key", I), ("loudness", D),
        ("mode", I), ("speechiness", D), ("acousticness", D), ("instrumentalness", D),
        ("liveness", D), ("valence", D), ("tempo", D), ("time_signature", I),
        ("track_genre", S), ("artist_id", S), ("album_id", S), ("track_image_url", S),
    ],
    "artists": [("id", S), ("name", S), ("followers", I), ("image_url", S)],
    "albums": [("id", S), ("name", S), ("release_date", S), ("image_url", S), ("type", S)],
    "album_artists": [("album_id", S), ("artist_id", S)],
    "users": [
        ("id", S), ("username", S), ("email", S), ("hashed_password", S),
        ("birthdate", T.DateType()), ("gender", S), ("roles", S),
    ],
    "playlists": [("id", S), ("name", S), ("description", S), ("cover_image_url", S)],
    "playlist_tracks": [("playlist_id", S), ("track_id", S), ("date_added", NTZ)],
    "playlist_user": [
        ("playlist_id", S), ("user_id", S), ("type", S), ("created_at", NTZ), ("last_played", NTZ),
    ],
}

STORED_SCHEMAS: dict[str, T.StructType] = {
    name: T.StructType(_fields(cols, PRIMARY_KEYS[name])) for name, cols in _COLUMNS.items()
}

RECOMMEND = T.StructType(_fields([("user_id", S), ("track_id", S), ("recommended_at", TS)]))
EMOTION_RECOMMEND = T.StructType(
    _fields([("user_id", S), ("emotion", S), ("track_id", S), ("recommended_at", TS)])
)
RELATED_SONG = T.StructType(_fields([("track_id", S), ("related_trackid", S)]))
TRACK_FEATURES = T.StructType(
    _fields([("track_id", S), ("features", T.ArrayType(T.FloatType()))], ("track_id",))
)
APP_EVENTS = T.StructType(
    _fields(
        [
            ("event_id", T.LongType()), ("ts", TS), ("received_at", TS), ("user_id", S),
            ("action", S), ("item_id", S), ("track_id", S), ("body", S),
        ],
        ("event_id",),
    )
)

# The denormalised 20-column track dataset (one row per credit row).
DATASET = T.StructType(
    _fields(
        [
            ("track_id", S), ("track_name", S), ("artists", S), ("album_name", S),
            ("duration_ms", I), ("popularity", I), ("explicit", B), ("danceability", D),
            ("energy", D), ("key", I), ("loudness", D), ("mode", I), ("speechiness", D),
            ("acousticness", D), ("instrumentalness", D), ("liveness", D), ("valence", D),
            ("tempo", D), ("time_signature", I), ("track_genre", S),
        ]
    )
)

WAREHOUSE_SCHEMAS = {
    "recommend": RECOMMEND,
    "emotion_recommend": EMOTION_RECOMMEND,
    "related_song": RELATED_SONG,
}

OTHER_SCHEMAS = {
    "track_features": TRACK_FEATURES,
    "app_events": APP_EVENTS,
}

ALL_SCHEMAS: dict[str, T.StructType] = {**STORED_SCHEMAS, **WAREHOUSE_SCHEMAS, **OTHER_SCHEMAS}

# The five moods the mood recommender answers for.
MOODS = ("lonely", "chill", "angry", "happy", "sad")

# Name and description of the liked-songs playlist a new user receives.
LIKED_SONGS = "Liked Songs"
LIKED_SONGS_DESCRIPTION = "Your personal liked songs collection"
# Cover of every liked-songs playlist the application creates.
DEFAULT_LIKED_COVER = "https://misc.scdn.co/liked-songs/liked-songs-640.png"
DEFAULT_COVER = "/default_cover.jpg"


def schema_of(name: str) -> T.StructType:
    """Declared schema of a table by name."""
    try:
        return ALL_SCHEMAS[name]
    except KeyError:
        raise ValueError(f"unknown table {name!r}") from None


def key_of(name: str) -> tuple[str, ...]:
    """Primary key columns of a stored table."""
    if name not in PRIMARY_KEYS:
        raise ValueError(f"not a stored table: {name!r}")
    return PRIMARY_KEYS[name]
