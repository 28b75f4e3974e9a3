"""Column expressions: durations, ISO and wall-clock times, media keys, parsing."""

from trackframe.functions.columns import (
    bangkok_time,
    date_label,
    format_duration,
    is_json_object,
    iso_timestamp,
    like_pattern,
    media_key,
    parse_mood_reply,
    parse_roles,
    safe_filename,
    utc_minute,
    uuid_from,
    wall_time,
)

__all__ = [
    "bangkok_time",
    "date_label",
    "format_duration",
    "is_json_object",
    "iso_timestamp",
    "like_pattern",
    "media_key",
    "parse_mood_reply",
    "parse_roles",
    "safe_filename",
    "utc_minute",
    "uuid_from",
    "wall_time",
]
