"""The client event log: de-duplication, body parsing and request extraction.

Every client request lands in ``app_events`` as delivered: some rows arrive
twice (same ``event_id``, identical row) and some arrive late.  Batch jobs
read it through :func:`requests`, which keeps one row per ``event_id`` and
parses the JSON body with the schema of the action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackframe.functions.columns import bangkok_time, is_json_object

# JSON body schema of each action that carries one.
BODY_SCHEMAS = {
    "signup": "username string, email string, password_hash string, birthdate string, gender string",
    "update_profile": "username string, email string, birthdate string, gender string",
    "create_playlist": "name string, description string, cover_image_url string",
    "edit_playlist": "name string, description string, cover_image_url string",
    "save_item": "type string",
    "search": "query string, filter_by string",
    "mood_reply": "intro string, mood string",
}

# Actions whose body must be a JSON object for any job to use them.
BODY_ACTIONS = ("search", "create_playlist", "edit_playlist", "save_item", "signup", "update_profile")


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id`` (deliveries of one event are identical rows)."""
    return events.dropDuplicates(["event_id"])


def requests(events: DataFrame, *actions: str, parse_body: bool = True) -> DataFrame:
    """Distinct events of the given actions, with ``body_ok`` and a parsed ``b`` struct
    when the action has a body schema, and ``local_ts`` (Bangkok wall time of ``ts``)."""
    rows = distinct_events(events.filter(F.col("action").isin(*actions)))
    rows = rows.withColumn("local_ts", bangkok_time(F.col("ts")))
    schemas = {BODY_SCHEMAS[a] for a in actions if a in BODY_SCHEMAS}
    if parse_body and len(schemas) == 1:
        schema = schemas.pop()
        ok = is_json_object(F.col("body"))
        rows = rows.withColumn("body_ok", ok).withColumn(
            "b", F.when(ok, F.from_json(F.col("body"), schema))
        )
    return rows


def clean_app_events(events: DataFrame) -> DataFrame:
    """One row per distinct event with ``status``: ``ok``, ``no_user`` or ``bad_body``."""
    rows = distinct_events(events)
    status = (
        F.when(F.col("user_id").isNull(), "no_user")
        .when(F.col("action").isin(*BODY_ACTIONS) & ~is_json_object(F.col("body")), "bad_body")
        .otherwise("ok")
    )
    return rows.withColumn("status", status)


def search_terms(events: DataFrame) -> DataFrame:
    """Distinct logged search terms (``query``) whose body parses with a non-null query."""
    r = requests(events, "search")
    return r.filter(F.col("body_ok") & F.col("b.query").isNotNull()).select(F.col("b.query").alias("query")).distinct()


def local_time(events: DataFrame) -> DataFrame:
    """Bangkok wall time of every distinct event instant."""
    return distinct_events(events).select("event_id", "ts", bangkok_time(F.col("ts")).alias("local_ts"))


EMAIL_PATTERN = r"^[^@\s]+@[^@\s.]+(\.[^@\s.]+)+$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def valid_date(text) -> F.Column:
    """The date of ``yyyy-MM-dd`` text when it is a real calendar date, else null."""
    text = F.col(text) if isinstance(text, str) else text
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return F.when(text.rlike(DATE_PATTERN) & (F.date_format(parsed, "yyyy-MM-dd") == text), parsed)


def validate_users(events: DataFrame) -> DataFrame:
    """Validate sign-up payloads; ``reason`` is null for a valid row.

    Reasons in order: ``bad_json``, ``missing_field``, ``bad_email``, ``bad_date``.
    """
    r = requests(events, "signup")

    def blank(c):
        return F.col(c).isNull() | (F.col(c) == "")

    b = r.select(
        "event_id",
        "body_ok",
        F.col("b.username").alias("username"),
        F.col("b.email").alias("email"),
        F.col("b.birthdate").alias("_birth"),
        F.col("b.gender").alias("gender"),
        F.col("b.password_hash").alias("password_hash"),
        "ts",
        "local_ts",
        "user_id",
    )
    date = valid_date(F.col("_birth"))
    reason = (
        F.when(~F.col("body_ok"), "bad_json")
        .when(blank("username") | blank("email") | blank("_birth"), "missing_field")
        .when(~F.col("email").rlike(EMAIL_PATTERN), "bad_email")
        .when(date.isNull(), "bad_date")
    )
    return b.withColumn("reason", reason).withColumn(
        "birthdate", F.when(F.col("reason").isNull(), date)
    )
