"""Table-change jobs: apply the event log's requests and write the changed tables.

Each job reads the tables of ``data_dir``, writes every changed table (and
any quarantine) as Parquet under ``out_dir`` (by default a folder in the
session's shared checkpoint folder, never the folder being read) and returns
the per-request outcomes read back from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackframe.operators import changes as ch
from trackframe.operators.replay import replay_library
from trackframe.session import input_mark, path_exists, resume_dir, work_dir
from trackframe.sources.tables import Tables, table_path, write_table


def write_result(spark: SparkSession, result: ch.ChangeResult, out_dir: str) -> DataFrame:
    """Write a change result's tables, extras and outcomes; return the outcomes."""
    for name, df in result.tables.items():
        write_table(df, name, out_dir)
    for name, df in result.extra.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}.parquet")
    result.outcomes.write.mode("overwrite").parquet(f"{out_dir}/outcomes.parquet")
    return spark.read.parquet(f"{out_dir}/outcomes.parquet")


def _run(job, name: str):
    def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
        out = out_dir or work_dir(spark, name, fresh=True)
        return write_result(spark, job(Tables(spark, data_dir)), out)

    run.__name__ = name
    run.__doc__ = job.__doc__
    return run


create_playlists = _run(ch.create_playlists, "create_playlists")
edit_playlists = _run(ch.edit_playlists, "edit_playlists")
delete_playlists = _run(ch.delete_playlists, "delete_playlists")
add_playlist_tracks = _run(ch.add_playlist_tracks, "add_playlist_tracks")
remove_playlist_tracks = _run(ch.remove_playlist_tracks, "remove_playlist_tracks")
like_tracks = _run(ch.like_tracks, "like_tracks")
unlike_tracks = _run(ch.unlike_tracks, "unlike_tracks")
toggle_likes = _run(ch.toggle_likes, "toggle_likes")
add_to_library = _run(ch.add_to_library, "add_to_library")
remove_from_library = _run(ch.remove_from_library, "remove_from_library")
update_last_played = _run(ch.update_last_played, "update_last_played")
register_users = _run(ch.register_users, "register_users")
update_profiles = _run(ch.update_profiles, "update_profiles")


# Phases of a full replay: accounts first, then everything in the users' libraries, each
# request judged at its own time.
REPLAY_PHASES = (
    ("register_users", ch.register_users),
    ("update_profiles", ch.update_profiles),
    ("replay_library", replay_library),
)

REPLAYED_TABLES = ("users", "playlists", "playlist_user", "playlist_tracks")


def apply_app_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the whole event log into the stored library tables, phase by phase.

    Every phase reads the tables the previous phase wrote, so lineage never
    grows across phases.  A phase whose outputs are complete is skipped on a
    re-run: the job restarts where it stopped.  Returns request counts per
    phase and outcome.
    """
    from pyspark.sql import functions as F

    from trackframe.sources.tables import read_table

    base = out_dir or f"{resume_dir(spark, 'apply_app_events', data_dir)}/{input_mark(spark, *(table_path(data_dir, n) for n in ('app_events', *REPLAYED_TABLES)))}"
    t = Tables(spark, data_dir)
    summaries = []
    for i, (name, job) in enumerate(REPLAY_PHASES):
        folder = f"{base}/{i:02d}_{name}"
        if not path_exists(spark, f"{folder}/outcomes.parquet/_SUCCESS"):
            result = job(t)
            for table in result.tables:
                write_table(result.tables[table], table, folder)
            for extra, df in result.extra.items():
                df.write.mode("overwrite").parquet(f"{folder}/{extra}.parquet")
            result.outcomes.write.mode("overwrite").parquet(f"{folder}/outcomes.parquet")
        changed = {}
        for table in REPLAYED_TABLES:
            if path_exists(spark, table_path(folder, table)):
                changed[table] = read_table(spark, table, folder)
        t = t.replace(**changed)
        outcomes = spark.read.parquet(f"{folder}/outcomes.parquet")
        col = "outcome" if "outcome" in outcomes.columns else None
        counts = outcomes.groupBy(F.col(col) if col else F.lit("applied").alias("outcome")).count()
        summaries.append(counts.select(F.lit(i).alias("phase"), F.lit(name).alias("job"), "outcome", F.col("count").alias("requests")))
    final = f"{base}/final"
    for table in REPLAYED_TABLES:
        write_table(t.get(table), table, final)
    from functools import reduce

    return reduce(DataFrame.unionByName, summaries)
