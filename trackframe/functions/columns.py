"""Column expressions shared by the operators.

Every function here returns a native Spark ``Column`` so it stays inside
whole-stage code generation; none uses a Python UDF.  Timestamps are handled
through epoch arithmetic so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Asia/Bangkok has kept UTC+7 without daylight saving since 1920.
BANGKOK_OFFSET_MICROS = 7 * 3600 * 1_000_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def format_duration(ms) -> Column:
    """``m:ss`` of a duration in milliseconds, rounding down; 3,600,000 gives ``60:00``.

    Minutes are unpadded and unbounded, seconds two digits; null stays null.
    """
    ms = _c(ms)
    minutes = F.floor(ms / F.lit(60000))
    seconds = F.floor(F.pmod(ms, F.lit(60000)) / F.lit(1000))
    return F.when(ms.isNotNull(), F.format_string("%d:%02d", minutes, seconds))


def iso_timestamp(ts) -> Column:
    """ISO text of a wall-clock timestamp: ``yyyy-MM-ddTHH:mm:ss`` plus ``.ffffff`` when
    the microseconds are not zero.  Null stays null."""
    full = F.date_format(_c(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.regexp_replace(full, r"\.000000$", "")


def wall_time(ts, offset_micros: int = BANGKOK_OFFSET_MICROS) -> Column:
    """The wall-clock time (``timestamp_ntz``) of an instant at a fixed UTC offset.

    Computed from epoch microseconds, so it is independent of the session zone.
    """
    micros = F.unix_micros(_c(ts)) + F.lit(offset_micros)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", micros, epoch)


def bangkok_time(ts) -> Column:
    """Bangkok wall time (UTC+7, no zone) of an instant, as the stored tables record it."""
    return wall_time(ts, BANGKOK_OFFSET_MICROS)


def utc_minute(ts) -> Column:
    """Index of the UTC clock minute of an instant (truncation, not a sliding window)."""
    return F.floor(F.unix_micros(_c(ts)) / F.lit(60_000_000))


def media_key(track_name, prefix: str = "tracks") -> Column:
    """Object key of a track's audio: prefix without outer slashes, ``/``, lower-cased title, ``.mp3``."""
    clean = prefix.strip("/")
    return F.concat(F.lit(clean + "/"), F.lower(_c(track_name)), F.lit(".mp3"))


def safe_filename(track_name) -> Column:
    """Keep letters, digits, space, ``-`` and ``_``; trim spaces; ``track`` if nothing is left."""
    name = _c(track_name)
    kept = F.btrim(F.regexp_replace(name, r"[^\p{L}\p{N} _-]", ""), F.lit(" "))
    return F.when(name.isNull(), F.lit(None).cast("string")).when(kept == "", F.lit("track")).otherwise(kept)


def parse_roles(roles) -> Column:
    """Split a packed role string on ``,`` without trimming; null or empty gives ``['user']``."""
    roles = _c(roles)
    return F.when(roles.isNull() | (roles == ""), F.array(F.lit("user"))).otherwise(F.split(roles, ",", -1))


def date_label(ts) -> Column:
    """English short date such as ``Jan 5, 2024``; null stays null."""
    return F.date_format(_c(ts), "MMM d, yyyy")


MOOD_REPLY_SCHEMA = "intro string, mood string"


def strip_json_fence(text) -> Column:
    """Remove surrounding white space and a Markdown code fence (```` ``` ```` or ```` ```json ````)."""
    t = F.regexp_replace(_c(text), r"^\s+|\s+$", "")
    t = F.regexp_replace(t, r"^```(?:json)?[ \t]*(?:\r?\n)?", "")
    t = F.regexp_replace(t, r"(?:\r?\n)?[ \t]*```$", "")
    return t


def parse_mood_reply(reply) -> Column:
    """Struct ``(intro, mood)`` read from a language-model reply; null fields when it is
    not a JSON object.  The mood is not checked against any list."""
    body = strip_json_fence(reply)
    parsed = F.from_json(body, MOOD_REPLY_SCHEMA)
    ok = is_json_object(body)
    return F.when(ok, parsed).otherwise(F.struct(F.lit(None).cast("string").alias("intro"),
                                                F.lit(None).cast("string").alias("mood")))


def is_json_object(text) -> Column:
    """True when the text parses as a JSON object (false for null, arrays, scalars, bad JSON)."""
    # Within brackets, text after the object makes the whole invalid.
    alone = F.json_array_length(F.concat(F.lit("["), _c(text), F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(_c(text)).isNotNull() & alone, F.lit(False))


def like_pattern(term) -> Column:
    """Turn a search term into a ``LIKE`` pattern matching names that *contain* it.

    The term is lower-cased; ``%`` and ``_`` stay wildcards; a backslash makes the
    next character literal (``\\d`` matches ``d``).  A term ending in a lone
    backslash gives null, which matches nothing.
    """
    t = F.lower(_c(term))
    # Escape pairs read left to right: park escaped backslashes first.
    parked = F.regexp_replace(t, r"\\\\", "\u0000")
    lone_tail = parked.endswith("\\")
    # A backslash before an ordinary character only marks it literal: drop it.
    plain = F.regexp_replace(parked, r"\\([^%_])", "$1")
    pattern = F.replace(plain, F.lit("\u0000"), F.lit("\\\\"))
    return F.when(lone_tail, F.lit(None).cast("string")).otherwise(F.concat(F.lit("%"), pattern, F.lit("%")))


def uuid_from(*cols) -> Column:
    """A UUID-shaped id derived from the given columns (deterministic, so retries agree)."""
    h = F.md5(F.concat_ws("\u0001", *[_c(c).cast("string") for c in cols]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )
