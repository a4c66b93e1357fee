"""Music recall: preference rates, user- and item-based collaborative filtering.

Everything starts from ``user_listen`` play rows. A play is valid when its
``remaintime`` (seconds played) reads as a finite number >= 0; ids are
trimmed. ``r(u,i)`` is the share of a user's valid seconds spent on song i.

Scale notes:
* Nearly all users share some popular song. Parts of the users are compared with
  each other, so the shuffle carries each user's rates once per part and no pairs.
* Song similarity is a self-join on the user. Pairs are generated once (``a < b``),
  aggregated with map-side partial sums and mirrored afterwards, which halves the
  shuffle. Norms ride along on the rate rows, so the big pair table is never joined
  again. The join salts users with many songs so their pairs spread over many tasks.
* Per-user top-N uses ``row_number() <= N``, planned as a partial
  ``WindowGroupLimit`` before the shuffle.
* Recall over "all unplayed songs" never builds users x songs: songs are ranked
  once globally, and a user's best N unplayed songs lie within the first
  ``N + history`` ranks, fetched by an equi-join on rank blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.text import parse_finite, strip_ws
from skein.operators.joins import attach_group_total
from skein.operators.ordering import WindowSpec, ordered_window, top_k_per_group
from skein.operators.pair_blocks import coded_lists, compare_in_blocks, member_lists, member_values, pair_sums
from skein.operators.pairs import salted_self_pairs
from skein.plans.recall_tables import ensure_table, overwrite_partition, require_table
from skein.plans.similar_listeners import Find, all_songs, best_songs, songs_of_similar_users
from skein.session import scratch_path, shuffle_partitions
from skein.sources.tables import read_table

RUN_DATE = "2027-01-01"
SCORE_DIGITS = 9


def rank_key(c: str) -> Column:
    """Scores are rounded before ranking so float summation order cannot flip ties."""
    return F.round(F.col(c), SCORE_DIGITS)


# --------------------------------------------------------------------------- rates

def valid_plays(listen: DataFrame) -> DataFrame:
    seconds = parse_finite(strip_ws("remaintime"))
    return (listen.select(strip_ws("user_id").alias("user_id"),
                          strip_ws("music_id").alias("music_id"),
                          seconds.alias("seconds"))
            .where((F.col("seconds") >= 0) & (F.col("seconds") < float("inf"))))


def preference_rates(plays: DataFrame) -> DataFrame:
    """``(user_id, music_id, rate)``: seconds on the song / all the user's seconds."""
    per_song = plays.groupBy("user_id", "music_id").agg(F.sum("seconds").alias("seconds"))
    return (attach_group_total(per_song, ["user_id"], "seconds", "_total")
            .where(F.col("_total") > 0)
            .select("user_id", "music_id", (F.col("seconds") / F.col("_total")).alias("rate")))


def listen_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preference_rates(valid_plays(read_table(spark, tables_dir, "user_listen")))


# --------------------------------------------------------------------- similarity

def with_norm(rates: DataFrame, entity: str) -> DataFrame:
    """``_norm`` = Euclidean norm of the entity's rates, over all of its rows."""
    squared = rates.withColumn("_sq", F.col("rate") * F.col("rate"))
    return (attach_group_total(squared, [entity], "_sq", "_ss")
            .withColumn("_norm", F.sqrt("_ss")).drop("_sq", "_ss"))


def _pair_cosine(rates: DataFrame, entity: str, shared: str, extra_keys: list[str] | None = None
                 ) -> DataFrame:
    """Cosine over ``shared`` between ``entity`` values; one row per unordered pair a < b.

    Norms are computed over all of an entity's rates. ``extra_keys`` restrict
    pairs to equal values of those columns (for cohorts); a pair found under
    several such keys keeps one dot product, which is the same under each.
    """
    extra_keys = extra_keys or []
    normed = with_norm(rates, entity)
    pairs = salted_self_pairs(normed, [shared, *extra_keys], entity,
                              {entity: "_a", "rate": "_ra", "_norm": "_na"},
                              {entity: "_b", "rate": "_rb", "_norm": "_nb"})
    dots = pairs.groupBy("_a", "_b", *extra_keys).agg(
        F.sum(F.col("_ra") * F.col("_rb")).alias("_dot"),
        F.max("_na").alias("_na"), F.max("_nb").alias("_nb"))
    if extra_keys:
        dots = dots.groupBy("_a", "_b").agg(F.max("_dot").alias("_dot"),
                                            F.max("_na").alias("_na"), F.max("_nb").alias("_nb"))
    return dots.select("_a", "_b", F.try_divide(F.col("_dot"), F.col("_na") * F.col("_nb"))
                       .alias("_cos"))


def _mirror(pairs: DataFrame, left: str, right: str, value: str, out: str) -> DataFrame:
    one = pairs.select(F.col("_a").alias(left), F.col("_b").alias(right), F.col(value).alias(out))
    two = pairs.select(F.col("_b").alias(left), F.col("_a").alias(right), F.col(value).alias(out))
    return one.unionByName(two)


def _song_lists(rates: DataFrame) -> DataFrame:
    """Each user's rates as a list, and their Euclidean norm."""
    return member_lists(rates, "user_id", "music_id", "rate", norm=F.sqrt(F.sum(F.col("rate") * F.col("rate"))))


def _user_cosines(left: pa.Table, right: pa.Table, same: bool) -> Iterator[pa.RecordBatch]:
    """The cosine of every two users who share a song, once per pair, unless they also share one of their ``earlier`` cohorts."""
    a, b, _ = coded_lists(left["members"], right["members"])
    ours, theirs = member_values(left["members"]), member_values(right["members"])
    users, others = (pa.concat_arrays(side["user_id"].chunks) for side in (left, right))
    norms, other_norms = left["norm"].to_numpy(), right["norm"].to_numpy()
    told = np.zeros((a.rows, b.rows if "earlier" in left.column_names else 0), bool)
    if told.size:
        for lo, met, _ in pair_sums(*coded_lists(left["earlier"], right["earlier"])[:2]):
            told[lo:lo + len(met)] = met
    for lo, met, dots in pair_sums(a, b, lambda x, y: ours[x] * theirs[y]):
        if told.size:
            met &= ~told[lo:lo + len(met)]
        if same:
            met &= np.arange(lo, lo + len(met))[:, None] < np.arange(b.rows)
        row, col = np.nonzero(met)
        with np.errstate(invalid="ignore", divide="ignore"):
            cosine = np.fmin(dots[row, col] / (norms[lo + row] * other_norms[col]), 1.0)
        yield pa.RecordBatch.from_arrays([users.take(pa.array(lo + row)), others.take(pa.array(col)), pa.array(cosine)],
                                         names=["a", "b", "sim"])


def _similar_users(lists: DataFrame, groups: list[str] | None = None) -> DataFrame:
    pairs = compare_in_blocks(lists, "user_id", _user_cosines, "a string, b string, sim double", groups)
    both = [F.struct(F.col(u).alias("user_id"), F.col(v).alias("sim_user_id"), "sim") for u, v in ("ab", "ba")]
    return pairs.select(F.inline(F.array(*both)))


def user_similarity(rates: DataFrame, find: Find | None = None) -> DataFrame:
    """``(user_id, sim_user_id, sim)`` for users sharing a song, both directions.

    With ``find``, the similarities are not listed but used where they arise, and its rows are returned.
    """
    return songs_of_similar_users(rates, find) if find else _similar_users(_song_lists(rates))


def profile_cohorts(profiles: DataFrame) -> DataFrame:
    """Distinct ``(user_id, gender, age, salary)``; a NULL attribute matches nothing."""
    return (profiles.select(strip_ws("user_id").alias("user_id"), "gender", "age", "salary")
            .where(F.col("gender").isNotNull() & F.col("age").isNotNull()
                   & F.col("salary").isNotNull())
            .distinct())


def cohort_user_similarity(rates: DataFrame, profiles: DataFrame, find: Find | None = None) -> DataFrame:
    """User similarity among users sharing a (gender, age, salary) cohort.

    Only users of one cohort are compared. Two users who share several cohorts are
    reported in the first of them, so each user takes along the cohorts before each one.
    ``find`` is that of ``user_similarity``.
    """
    if find:
        return songs_of_similar_users(rates, find, profile_cohorts(profiles))
    cohort = ["gender", "age", "salary"]
    cohorts = profile_cohorts(profiles).groupBy("user_id").agg(F.collect_set(F.struct(*cohort)).alias("_all"))
    cohorts = cohorts.select("user_id", "_all", F.explode("_all").alias("_one"))
    earlier = F.transform(F.filter("_all", lambda c: c < F.col("_one")), lambda c: F.to_json(c))
    members = _song_lists(rates).join(cohorts.select("user_id", "_one.*", earlier.alias("earlier")), "user_id")
    return _similar_users(members, cohort)


def item_similarity(rates: DataFrame, scale: float = 0.5) -> DataFrame:
    """``(music_id, sim_music_id, sim)``: ``scale`` times the cosine over shared users.

    A song played for no time at all has no direction, so its similarities are NULL.
    """
    pairs = _pair_cosine(rates, "music_id", "user_id")
    pairs = pairs.withColumn("_cos", F.when(F.col("_cos").isNotNull(), F.least("_cos", F.lit(1.0)) * scale))
    return _mirror(pairs, "music_id", "sim_music_id", "_cos", "sim")


# ------------------------------------------------------------------ user-CF recall

def user_cf_scores(rates: DataFrame, sims: DataFrame) -> DataFrame:
    """``score(u,i) = sum over similar users v of sim(u,v) * r(v,i)`` for unplayed songs.

    For any given similarities; ``best_songs`` needs no table of them. The sum runs before the anti-join: partial sums combine map-side, so only one
    row per (user, song) is shuffled and checked against the user's plays.
    """
    theirs = rates.select(F.col("user_id").alias("sim_user_id"), "music_id", F.col("rate").alias("_rv"))
    summed = sims.join(theirs, "sim_user_id").groupBy("user_id", "music_id").agg(
        F.sum(F.col("sim") * F.col("_rv")).alias("score"))
    return summed.join(rates.select("user_id", "music_id"), ["user_id", "music_id"], "left_anti")


def user_cf_top_n(scores: DataFrame, n: int = 10) -> DataFrame:
    """Each user's N best songs by summed score, ties by song id."""
    return top_k_per_group(scores, ["user_id"],
                           [rank_key("score").desc(), F.col("music_id").asc()], n)


def user_cf_recall(scores: DataFrame, table: str, run_date: str, n: int = 10) -> DataFrame:
    """Write the day's user-CF recall into ``table`` (partition ``date``) and return it."""
    require_table(scores.sparkSession, table)
    out = user_cf_top_n(scores, n).select("user_id", "music_id", "score", F.col("rank").cast("int").alias("rank"))
    return overwrite_partition(out, table, run_date)


# ------------------------------------------------------------------ item-CF recall

def item_neighbors(sims: DataFrame, k: int = 30) -> DataFrame:
    return top_k_per_group(sims, ["music_id"],
                           [rank_key("sim").desc_nulls_last(), F.col("sim_music_id").asc()], k)


def user_favorites(rates: DataFrame, k: int = 20) -> DataFrame:
    return top_k_per_group(rates, ["user_id"],
                           [rank_key("rate").desc(), F.col("music_id").asc()], k)


def item_scores(neighbors: DataFrame, favorites: DataFrame) -> DataFrame:
    """``sum(rate * sim) / sum(sim)`` per target song over all users' favourites.

    Favourites are pre-aggregated per song (sum of rates, number of users), so
    the join is songs x neighbours instead of users x neighbours.
    """
    fav = favorites.groupBy("music_id").agg(F.sum("rate").alias("_rates"),
                                            F.count(F.lit(1)).alias("_users"))
    joined = neighbors.select(F.col("music_id").alias("_target"),
                              F.col("sim_music_id").alias("music_id"), "sim").join(fav, "music_id")
    return joined.groupBy(F.col("_target").alias("music_id")).agg(
        F.try_divide(F.sum(F.col("sim") * F.col("_rates")), F.sum(F.col("sim") * F.col("_users")))
        .alias("score"))


def top_unseen(users: DataFrame, items: DataFrame, seen: DataFrame, n: int,
               item_order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Each user's first ``n`` items in a global item order, skipping items they have.

    ``users``: (user_id, history) with history = number of items the user has;
    ``items``: item rows with ``music_id`` plus the order columns;
    ``seen``: (user_id, music_id). A user's answer lies within the first
    ``n + history`` items, so only those ranks are joined, in blocks of ``n``.

    Every user wants the first block, and whoever wants a block wants all before
    it. Block b therefore has ``tasks / (b + 1)`` copies, each for a part of the
    users: no copy meets more than its share of all (user, block) rows, and the
    copies together are few, about ``tasks * log(tasks)``.
    """
    block = max(n, 1)
    ranked = ordered_window(items, [], item_order, item_order, [WindowSpec("_g", "row_number")])
    ranked = ranked.withColumn("_block", F.floor((F.col("_g") - 1) / block))
    wants = users.select("user_id", (F.col("history") + n).alias("_limit")).withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.floor((F.col("_limit") - 1) / block))))
    copies = F.ceil(shuffle_partitions(users.sparkSession) / (F.col("_block") + 1))
    wants = wants.withColumn("_copy", F.pmod(F.xxhash64("user_id"), copies))
    ranked = ranked.withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1)))
    cand = wants.join(ranked, ["_block", "_copy"]).where(F.col("_g") <= F.col("_limit"))
    cand = cand.join(seen, ["user_id", "music_id"], "left_anti")
    return top_k_per_group(cand, ["user_id"], [F.col("_g").asc()], n, rank_col).drop(
        "_block", "_copy", "_limit", "_g")


def item_cf_top_n(rates: DataFrame, scores: DataFrame, n: int = 30) -> DataFrame:
    """Each user's N best-scored songs they never played."""
    users = rates.groupBy("user_id").agg(F.count(F.lit(1)).alias("history"))
    items = scores.where(F.col("score").isNotNull())
    top = top_unseen(users, items, rates.select("user_id", "music_id"), n,
                     [rank_key("score").desc(), F.col("music_id").asc()])
    return top.select("user_id", "music_id", "score", F.col("rank").cast("int").alias("rank"))


def item_cf_recall(rates: DataFrame, scores: DataFrame, table: str, run_date: str,
                   n: int = 30) -> DataFrame:
    """Write the day's item-CF recall into ``table`` (partition ``date``) and return it."""
    return overwrite_partition(item_cf_top_n(rates, scores, n), table, run_date)


# ------------------------------------------------------------------------- queries

def _tables(spark, tables_dir):
    return listen_rates(spark, tables_dir)


def q_listen_preference_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's share of listening time per song."""
    return _tables(spark, tables_dir)


def q_user_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine similarity of users who played a common song, both directions."""
    return user_similarity(_tables(spark, tables_dir))


def q_cohort_user_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User similarity restricted to users sharing a gender, age and salary cohort."""
    return cohort_user_similarity(_tables(spark, tables_dir),
                                  read_table(spark, tables_dir, "user_profile"))


def q_user_cf_recall_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unplayed song of every similar user, scored by similarity times rate."""
    return user_similarity(_tables(spark, tables_dir), all_songs())


def _recall_location(spark, table):
    return scratch_path(spark, table)


def q_user_cf_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best unplayed songs per user from similar users, stored in the dated recall table."""
    ensure_table(spark, "user_recall", _recall_location(spark, "user_recall"), with_rank=True)
    return user_cf_recall(user_similarity(_tables(spark, tables_dir), best_songs(10)), "user_recall", RUN_DATE)


def q_cohort_user_cf_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-CF recall with neighbours from the same cohort, stored in the dated recall table."""
    ensure_table(spark, "user_recall", _recall_location(spark, "user_recall"), with_rank=True)
    scores = cohort_user_similarity(_tables(spark, tables_dir), read_table(spark, tables_dir, "user_profile"), best_songs(10))
    return user_cf_recall(scores, "user_recall", RUN_DATE)


def q_item_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half the cosine similarity of songs over the users who played both."""
    return item_similarity(_tables(spark, tables_dir))


def q_item_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thirty most similar songs of every song."""
    return item_neighbors(item_similarity(_tables(spark, tables_dir)))


def q_user_favorites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's twenty songs with the highest preference rate."""
    return user_favorites(_tables(spark, tables_dir))


def q_item_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A global score per song from similar songs' favourite rates."""
    rates = _tables(spark, tables_dir)
    return item_scores(item_neighbors(item_similarity(rates)), user_favorites(rates))


def q_item_cf_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's thirty best-scored unplayed songs, stored in the dated music recall table."""
    ensure_table(spark, "music_recall", _recall_location(spark, "music_recall"), with_rank=True)
    rates = _tables(spark, tables_dir)
    scores = item_scores(item_neighbors(item_similarity(rates)), user_favorites(rates))
    return item_cf_recall(rates, scores, "music_recall", RUN_DATE)


# ------------------------------------------------------------------ reference SQL

RATES_CTE_SQL = r"""
plays AS (
  SELECT regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS user_id,
         regexp_replace(music_id, '^\s+|\s+$', '', 'g') AS music_id,
         TRY_CAST(regexp_replace(remaintime, '^\s+|\s+$', '', 'g') AS DOUBLE) AS seconds
  FROM user_listen
  WHERE regexp_matches(regexp_replace(remaintime, '^\s+|\s+$', '', 'g'),
                       '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
),
valid AS (SELECT * FROM plays WHERE seconds >= 0 AND isfinite(seconds)),
per_song AS (SELECT user_id, music_id, sum(seconds) AS s FROM valid GROUP BY ALL),
totals AS (SELECT user_id, sum(s) AS t FROM per_song GROUP BY ALL),
rates AS (
  SELECT p.user_id, p.music_id, p.s / t.t AS rate
  FROM per_song p JOIN totals t USING (user_id) WHERE t.t > 0
)"""

LISTEN_PREFERENCE_RATES_SQL = "WITH" + RATES_CTE_SQL + "\nSELECT * FROM rates"

_USER_SIM_SQL = RATES_CTE_SQL + r""",
unorm AS (SELECT user_id, sqrt(sum(rate * rate)) AS n FROM rates GROUP BY ALL),
usim AS (
  SELECT a.user_id, b.user_id AS sim_user_id,
         least(sum(a.rate * b.rate) / (max(na.n) * max(nb.n)), 1.0) AS sim
  FROM rates a JOIN rates b ON a.music_id = b.music_id AND a.user_id <> b.user_id
  JOIN unorm na ON na.user_id = a.user_id JOIN unorm nb ON nb.user_id = b.user_id
  GROUP BY a.user_id, b.user_id
)"""

USER_SIMILARITY_SQL = "WITH" + _USER_SIM_SQL + "\nSELECT * FROM usim"

_COHORT_SQL = r""",
cohorts AS (
  SELECT DISTINCT regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS user_id, gender, age, salary
  FROM user_profile WHERE gender IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL
),
csim AS (
  SELECT s.* FROM usim s
  WHERE EXISTS (SELECT 1 FROM cohorts ca JOIN cohorts cb
                ON ca.gender = cb.gender AND ca.age = cb.age AND ca.salary = cb.salary
                WHERE ca.user_id = s.user_id AND cb.user_id = s.sim_user_id)
)"""

COHORT_USER_SIMILARITY_SQL = "WITH" + _USER_SIM_SQL + _COHORT_SQL + "\nSELECT * FROM csim"

_DETAIL_SQL = r""",
detail AS (
  SELECT s.user_id, s.sim_user_id, r.music_id, s.sim * r.rate AS score
  FROM {sims} s JOIN rates r ON r.user_id = s.sim_user_id
  WHERE NOT EXISTS (SELECT 1 FROM rates m WHERE m.user_id = s.user_id AND m.music_id = r.music_id)
)"""

USER_CF_RECALL_DETAIL_SQL = ("WITH" + _USER_SIM_SQL + _DETAIL_SQL.format(sims="usim")
                             + "\nSELECT * FROM detail")

_TOP_SQL = r"""
SELECT user_id, music_id, score, rank, '{date}' AS date FROM (
  SELECT user_id, music_id, score,
         CAST(row_number() OVER (PARTITION BY user_id
              ORDER BY round(score, 9) DESC, music_id) AS INTEGER) AS rank
  FROM (SELECT user_id, music_id, sum(score) AS score FROM detail GROUP BY ALL))
WHERE rank <= {n}"""

USER_CF_RECALL_SQL = ("WITH" + _USER_SIM_SQL + _DETAIL_SQL.format(sims="usim")
                      + _TOP_SQL.format(date=RUN_DATE, n=10))
COHORT_USER_CF_RECALL_SQL = ("WITH" + _USER_SIM_SQL + _COHORT_SQL + _DETAIL_SQL.format(sims="csim")
                             + _TOP_SQL.format(date=RUN_DATE, n=10))

_ITEM_SQL = RATES_CTE_SQL + r""",
inorm AS (SELECT music_id, sqrt(sum(rate * rate)) AS n FROM rates GROUP BY ALL),
isim AS (
  SELECT a.music_id, b.music_id AS sim_music_id,
         CASE WHEN max(na.n) * max(nb.n) > 0
              THEN 0.5 * least(sum(a.rate * b.rate) / (max(na.n) * max(nb.n)), 1.0) END AS sim
  FROM rates a JOIN rates b ON a.user_id = b.user_id AND a.music_id <> b.music_id
  JOIN inorm na ON na.music_id = a.music_id JOIN inorm nb ON nb.music_id = b.music_id
  GROUP BY a.music_id, b.music_id
),
neigh AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY music_id
                   ORDER BY round(sim, 9) DESC NULLS LAST, sim_music_id) AS INTEGER) AS rank
    FROM isim) WHERE rank <= 30
),
fav AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY user_id
                   ORDER BY round(rate, 9) DESC, music_id) AS INTEGER) AS rank
    FROM rates) WHERE rank <= 20
),
iscore AS (
  SELECT n.music_id, sum(f.rate * n.sim) / nullif(sum(n.sim), 0) AS score
  FROM neigh n JOIN fav f ON f.music_id = n.sim_music_id GROUP BY n.music_id
)"""

ITEM_SIMILARITY_SQL = "WITH" + _ITEM_SQL + "\nSELECT * FROM isim"
ITEM_NEIGHBORS_SQL = "WITH" + _ITEM_SQL + "\nSELECT * FROM neigh"
USER_FAVORITES_SQL = "WITH" + _ITEM_SQL + "\nSELECT * FROM fav"
ITEM_SCORES_SQL = "WITH" + _ITEM_SQL + "\nSELECT * FROM iscore"
ITEM_CF_RECALL_SQL = "WITH" + _ITEM_SQL + f""",
cand AS (
  SELECT u.user_id, s.music_id, s.score FROM (SELECT DISTINCT user_id FROM rates) u
  CROSS JOIN iscore s
  WHERE s.score IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM rates r WHERE r.user_id = u.user_id AND r.music_id = s.music_id)
)
SELECT user_id, music_id, score, rank, '{RUN_DATE}' AS date FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id
                 ORDER BY round(score, 9) DESC, music_id) AS INTEGER) AS rank FROM cand)
WHERE rank <= 30"""


# ------------------------------------------------------------ hour-of-day profile

def listen_hour_profile(listen: DataFrame) -> DataFrame:
    """Valid plays and seconds per user and hour of day (0-23), with the hour's share of the
    user's seconds. Plays with a blank or out-of-range hour are left out."""
    hour = F.col("duration_hour")
    parsed = listen.select("*", F.when(strip_ws(hour).rlike("^[0-9]{1,2}$"),
                                       strip_ws(hour).cast("int")).alias("hour"))
    seconds = parse_finite(strip_ws("remaintime"))
    plays = (parsed.where(F.col("hour").between(0, 23))
             .select(strip_ws("user_id").alias("user_id"), F.col("hour").alias("_h"),
                     seconds.alias("seconds"))
             .where((F.col("seconds") >= 0) & (F.col("seconds") < float("inf"))))
    per_hour = plays.groupBy("user_id", "_h").agg(F.count(F.lit(1)).alias("plays"),
                                                  F.sum("seconds").alias("seconds"))
    per_hour = attach_group_total(per_hour, ["user_id"], "seconds", "_total")
    return per_hour.select("user_id", F.col("_h").alias("hour"), "plays", "seconds",
                           F.try_divide(F.col("seconds"), F.col("_total")).alias("share"))


def cohort_listening_report(listen: DataFrame, profiles: DataFrame) -> DataFrame:
    """Users, listeners and seconds played per (gender, age, salary) cohort, silent cohorts included."""
    played = valid_plays(listen).groupBy("user_id").agg(F.sum("seconds").alias("seconds"))
    members = played.join(profile_cohorts(profiles), "user_id", "right")
    return members.groupBy("gender", "age", "salary").agg(
        F.count("user_id").alias("users"), F.count("seconds").alias("listeners"),
        F.coalesce(F.sum("seconds"), F.lit(0.0)).alias("seconds"))


def q_cohort_listening_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How large the cohorts are that cohort recall draws neighbours from, and how much they listen."""
    return cohort_listening_report(read_table(spark, tables_dir, "user_listen"),
                                   read_table(spark, tables_dir, "user_profile"))


COHORT_LISTENING_REPORT_SQL = "WITH" + RATES_CTE_SQL + r""",
s AS (SELECT user_id, sum(seconds) AS seconds FROM valid GROUP BY ALL),
c AS (SELECT DISTINCT regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS user_id, gender, age, salary FROM user_profile
      WHERE gender IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL)
SELECT gender, age, salary, count(c.user_id) AS users, count(s.user_id) AS listeners,
       coalesce(sum(s.seconds), 0.0) AS seconds
FROM c LEFT JOIN s USING (user_id) GROUP BY ALL"""


def q_listen_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays, seconds and share of listening time per user and hour of day."""
    return listen_hour_profile(read_table(spark, tables_dir, "user_listen"))


LISTEN_HOUR_PROFILE_SQL = r"""
WITH p AS (
  SELECT regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS user_id,
         CAST(regexp_replace(duration_hour, '^\s+|\s+$', '', 'g') AS INTEGER) AS hour,
         TRY_CAST(regexp_replace(remaintime, '^\s+|\s+$', '', 'g') AS DOUBLE) AS seconds
  FROM user_listen
  WHERE regexp_matches(regexp_replace(duration_hour, '^\s+|\s+$', '', 'g'), '^[0-9]{1,2}$')
    AND regexp_matches(regexp_replace(remaintime, '^\s+|\s+$', '', 'g'),
                       '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')),
v AS (SELECT * FROM p WHERE hour BETWEEN 0 AND 23 AND seconds >= 0 AND isfinite(seconds)),
h AS (SELECT user_id, hour, count(*) AS plays, sum(seconds) AS seconds FROM v GROUP BY ALL)
SELECT user_id, hour, plays, seconds, seconds / nullif(sum(seconds) OVER (PARTITION BY user_id), 0) AS share
FROM h"""
