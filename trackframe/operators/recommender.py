"""Learn from playlists which new tracks each user would add.

A track's score for a user is its share of all playlists' tracks, raised where
the user's own tracks are of its genre: with few tracks the whole audience
decides, with many the user's own genres do.

    score = holders * (own tracks of the genre / holders of the genre
                       + prior / all holders) / (own tracks + prior)

Within a genre, and among the genres that a user lacks, the score falls with
the number of holders alone. The best new tracks are therefore among the
first few of each of the user's genres and of the whole catalog, so no user is
ever compared with every track.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackframe.schemas import MOODS
from trackframe.sources.tables import Tables

LIST_LENGTH = 15
#: How many tracks of one's own weigh as much as the taste of all users.
PRIOR = 20.0
#: Holders that every track is given, so that tracks without any have a score too.
EXTRA_HOLDERS = 0.1
#: Places of each genre's list, and of the list of all tracks, that are kept in one row.
SHORT_LIST = 64
#: So many genres' short lists are sent to every task.
FEW_GENRES = 1_000
#: A task finds candidates for the holders of about so many tracks, which it can sort in memory.
HELD_PER_TASK = 20_000
#: Valence and energy that stand for each mood, both from 0 to 1.
MOOD_CENTRES = {"lonely": (0.25, 0.35), "chill": (0.6, 0.3), "angry": (0.3, 0.85), "happy": (0.8, 0.75), "sad": (0.15, 0.15)}


def held_tracks(t: Tables) -> DataFrame:
    """Known tracks in the playlists of each known user, once each, with the last date added."""
    lists = t.playlist_user.where("type = 'playlist'").select("user_id", "playlist_id")
    rows = lists.join(t.playlist_tracks.select("playlist_id", "track_id", "date_added"), "playlist_id")
    rows = rows.join(t.users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    rows = rows.join(t.songs.select("track_id"), "track_id", "left_semi")
    return rows.groupBy("user_id", "track_id").agg(F.max("date_added").alias("added"))


def track_pools(t: Tables, pool: Column | None = None) -> DataFrame:
    """Every track with its genre and the ``pool`` of tracks that it is listed in."""
    tracks = t.songs.groupBy("track_id").agg(
        F.coalesce(F.min("track_genre"), F.lit("")).alias("genre"), F.max("valence").alias("valence"), F.max("energy").alias("energy"))
    return tracks.select("track_id", "genre", (F.lit("") if pool is None else pool).alias("pool"))


def nearest_mood() -> Column:
    """The mood whose centre is nearest to a track's valence and energy; unknown values count as middling."""
    valence, energy = (F.coalesce(F.col(c), F.lit(0.5)) for c in ("valence", "energy"))
    ways = [F.struct(((valence - v) * (valence - v) + (energy - e) * (energy - e)).alias("way"), F.lit(m).alias("mood")) for m, (v, e) in MOOD_CENTRES.items()]
    return F.least(*ways)["mood"]


def _placed(tracks: DataFrame, groups: list[str]) -> DataFrame:
    """Number the tracks of each group from 1 by falling number of holders.

    Tracks with equally many holders are cut into ranges of their tie-breaker, which are
    numbered on their own and shifted, so no task sorts a whole catalog.
    """
    ranged = tracks.withColumn("part", F.shiftright("tie", 58))  # 64 ranges, in order
    parts = [*groups, "holders", "part"]
    order = Window.partitionBy(*groups).orderBy(F.desc("holders"), "part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranged.groupBy(*parts).agg(F.count("*").alias("n")).select(*parts, F.coalesce(F.sum("n").over(order), F.lit(0)).alias("shift"))
    numbered = ranged.withColumn("nth", F.row_number().over(Window.partitionBy(*parts).orderBy("tie", "track_id")))
    return numbered.join(shifts, parts).withColumn("place", F.col("shift") + F.col("nth")).drop("part", "nth", "shift")


def best_new_tracks(
    held: DataFrame, tracks: DataFrame, pools: Sequence[str] = ("",), n: int = LIST_LENGTH, seed: int = 0, prior: float = PRIOR, by_genre: bool = True,
) -> DataFrame:
    """The ``n`` tracks of each pool that score highest for each user among those the user lacks.

    Returns ``user_id``, ``pool``, ``rank`` from 1, ``track_id`` and ``score``. The
    seed orders tracks of equal score. Without ``by_genre`` the most widely held tracks come first.
    """
    holders = held.groupBy("track_id").agg(F.count("*").alias("n"))
    weighed = tracks.join(holders, "track_id", "left").select(
        "track_id", "genre", "pool", (F.coalesce("n", F.lit(0)) + F.lit(EXTRA_HOLDERS)).alias("holders"), F.xxhash64(F.lit(seed), "track_id").alias("tie")).checkpoint()
    everyone = weighed.agg(F.sum("holders")).first()[0] or 1.0
    genres = weighed.groupBy(F.col("genre").alias("list")).agg(F.sum("holders").alias("genre_holders")).checkpoint()
    few_genres = genres.count() <= FEW_GENRES
    owned = held.join(weighed.select("track_id", "genre"), "track_id").select("user_id", "track_id", "genre").repartition(held.count() // HELD_PER_TASK + 1, "user_id")
    tastes = owned.groupBy("user_id", "genre").agg(F.count("*").alias("own"), F.collect_list("track_id").alias("mine"))
    users = tastes.groupBy("user_id").agg(F.sum("own").alias("own_total"), F.collect_list(F.struct("genre", "own", "mine")).alias("tastes"))
    everything = F.struct(F.lit(None).cast("string").alias("genre"), F.col("own_total").alias("own"), F.flatten("tastes.mine").alias("mine"))
    asked = F.concat("tastes", F.array(everything)) if by_genre else F.array(everything)
    asks = users.select("user_id", "own_total", F.col("tastes.genre").alias("genres"), F.explode(asked).alias("a")).select("user_id", "own_total", "genres", "a.*")

    # The tracks of each pool by place: all of them, and with a genre's name those of the genre.
    ranked = weighed.where(F.col("pool").isin(*pools))
    track = F.struct("place", "track_id", F.col("genre").alias("of"), "holders", "tie").alias("track")
    placed = _placed(ranked, ["pool"]).select("pool", F.lit(None).cast("string").alias("list"), track)
    if by_genre:
        placed = placed.union(_placed(ranked, ["pool", "genre"]).select("pool", F.col("genre").alias("list"), track))
    same_list = F.col("genre").eqNullSafe(F.col("list"))

    def best(found: DataFrame) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("user_id", "pool").orderBy(F.desc("score"), "tie", "track_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= n)

    def scored(found: DataFrame) -> DataFrame:
        # A user's own genres have lists of their own, so the list of all tracks adds the other genres only.
        if by_genre:
            found = found.where(F.col("genre").isNotNull() | ~F.array_contains("genres", F.col("track.of")))
        found = found.join(F.broadcast(genres) if few_genres else genres, same_list, "left") if by_genre else found.withColumn("genre_holders", F.lit(1.0))
        own = F.when(F.col("genre").isNotNull(), F.col("own") / F.col("genre_holders")).otherwise(0.0)
        score = F.col("track.holders") * (own + F.lit(prior / everyone)) / (F.col("own_total") + prior)
        return best(found.select("user_id", "pool", "track.track_id", "track.tie", score.alias("score")))

    # The first own + n places hold n tracks that the user lacks, if there are as many. Short lists are cut
    # where the user's row lies; only users with many tracks look places up one by one.
    tops = placed.where(F.col("track.place") <= SHORT_LIST).groupBy("pool", "list").agg(F.array_sort(F.collect_list("track")).alias("tops"))
    lacking = F.filter(F.slice("tops", F.lit(1), (F.col("own") + n).cast("int")), lambda x: ~F.array_contains("mine", x["track_id"]))
    short = asks.where(F.col("own") + n <= SHORT_LIST).join(F.broadcast(tops) if few_genres else tops, same_list)
    short = short.select("user_id", "own_total", "genres", "genre", "own", "pool", F.explode(F.slice(lacking, 1, n)).alias("track"))
    places = asks.where(F.col("own") + n > SHORT_LIST).drop("mine").withColumn("place", F.explode(F.sequence(F.lit(1).cast("long"), F.col("own") + n)))
    long = places.join(placed, same_list & (F.col("place") == F.col("track.place"))).drop("list", "place").withColumn("track_id", F.col("track.track_id"))
    long = long.join(held.select("user_id", "track_id"), ["user_id", "track_id"], "left_anti").drop("track_id")
    return best(scored(short).union(scored(long))).select("user_id", "pool", "rank", "track_id", "score")


def quality_check(held: DataFrame, tracks: DataFrame, n: int = LIST_LENGTH, seed: int = 0, prior: float = PRIOR) -> DataFrame:
    """How often the lists hold the track that a user added last, when learnt without it.

    One row: ``held_back`` (users with two or more tracks), ``share_found`` and
    ``share_found_by_popularity``, what the most widely held tracks would find.
    """
    last = held.groupBy("user_id").agg(F.max(F.struct("added", "track_id"))["track_id"].alias("track_id"), F.count("*").alias("n")).where("n > 1")
    last = last.select("user_id", "track_id").checkpoint()
    rest = held.join(last, ["user_id", "track_id"], "left_anti").checkpoint()
    hits = [
        best_new_tracks(rest, tracks, n=n, seed=seed, prior=prior, by_genre=g).select("user_id", "track_id", F.lit(1).alias(name))
        for g, name in ((True, "model"), (False, "popular"))
    ]
    for found in hits:
        last = last.join(found, ["user_id", "track_id"], "left")
    share = lambda name: (F.count(name) / F.greatest(F.count("*"), F.lit(1)))
    return last.agg(F.count("*").alias("held_back"), share("model").alias("share_found"), share("popular").alias("share_found_by_popularity"))


def mood_lists(t: Tables, n: int = LIST_LENGTH, seed: int = 0) -> DataFrame:
    """For each user and mood, the best new tracks among those whose sound is nearest to the mood."""
    return best_new_tracks(held_tracks(t).checkpoint(), track_pools(t, nearest_mood()), MOODS, n, seed)
