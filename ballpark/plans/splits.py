"""Train/test splits of the game table, split baselines and a priority
sampler.

The stratified split and the sampler use seeded hashes of row values instead
of random generators, so reruns, lost executors and repartitioning give the
same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballpark.operators import sequence_stats
from ballpark.plans.games import game_weather_job, paired_games_job, with_label


class SplitError(ValueError):
    """A split has no rows."""


def temporal_split(games: DataFrame, test_year: int | None = None) -> tuple[DataFrame, int]:
    """Adds ``split``: 'test' for the test season (by default the last
    season), 'train' for earlier ones. Fails when either side is empty."""
    years = sorted(r[0] for r in games.select("yearID").distinct().collect() if r[0] is not None)
    if not years:
        raise SplitError("no games")
    test_year = test_year if test_year is not None else years[-1]
    if not any(y < test_year for y in years):
        raise SplitError(f"no training season before {test_year}")
    if test_year not in years:
        raise SplitError(f"no games in test season {test_year}")
    split = F.when(F.col("yearID") == test_year, "test").when(F.col("yearID") < test_year, "train")
    return games.withColumn("split", split).filter(F.col("split").isNotNull()), test_year


def split_baseline(labelled: DataFrame) -> DataFrame:
    """Per split: games, home-win rate p and majority baseline max(p, 1-p)."""
    s, _ = temporal_split(labelled)
    agg = s.groupBy("split").agg(F.count(F.lit(1)).alias("games"),
                                 F.avg("home_win").alias("home_win_rate"))
    return agg.withColumn("majority_baseline",
                          F.greatest("home_win_rate", 1 - F.col("home_win_rate")))


def stratified_split(labelled: DataFrame, label: str = "home_win", seed: int = 42,
                     test_share: float = 0.2, chunks: int = 1024) -> DataFrame:
    """Seeded test/train assignment with round(test_share * m) test rows in
    each label class of m rows.

    Rows are ordered by a seeded hash of their values within each class; the
    first round(share * m) positions go to test. Positions come from the
    chunked prefix-sum operator (chunks are hash ranges), so a class is never
    sorted in one task."""
    cols = [c for c in labelled.columns]
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    x = labelled.withColumn("_h", h)
    sizes = {r[0]: r[1] for r in x.groupBy(label).count().collect()}
    quota = F.lit(None).cast("long")
    for value, m in sizes.items():
        quota = F.when(F.col(label).eqNullSafe(F.lit(value)), F.lit(int(round(test_share * m)))
                       ).otherwise(quota)
    x = sequence_stats(x.withColumn("_one", F.lit(1)), [label], [F.col("_h")],
                       F.shiftright(F.col("_h"), 64 - 10), sums={"_one": "_pos"})
    return x.withColumn("split", F.when(F.col("_pos") <= quota, "test").otherwise("train")
                        ).drop("_h", "_one", "_pos")


def priority_sample(items: DataFrame, priority: F.Column, size: int = 1000, alpha: float = 0.6,
                    beta: float = 0.4, seed: int = 42, cells: int = 4096) -> DataFrame:
    """Draw ``size`` items with replacement, item i with probability
    p_i = priority_i^alpha / sum(priority^alpha), with importance weights
    (N * p_i)^-beta scaled by their largest value in the sample.

    Items get prefix sums of priority^alpha in a seeded-hash order (chunked,
    so no single task sorts everything). The sums are of whole numbers, shares
    of 2^60, so that neighbouring intervals meet exactly and each draw hits one
    item. Each draw is a seeded uniform point below the last sum; both draws and item intervals are bucketed on a grid of
    ``cells`` so the interval lookup is an equi-join plus a range check."""
    x = items.withColumn("_w", F.pow(priority, F.lit(alpha)))
    x = x.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in items.columns]))
    tot = x.agg(F.sum("_w").alias("s"), F.count(F.lit(1)).alias("n")).first()
    total, n = float(tot["s"]), int(tot["n"])
    x = x.withColumn("_k", F.lit(0)).withColumn(
        "_share", F.round(F.col("_w") / F.lit(total) * F.lit(float(1 << 60))).cast("long"))
    end = x.agg(F.sum("_share")).first()[0]
    x = sequence_stats(x, ["_k"], [F.col("_h")], F.shiftright(F.col("_h"), 64 - 10),
                       sums={"_share": "_hi"})
    x = x.withColumn("_lo", F.col("_hi") - F.col("_share"))
    cell = lambda v: F.least(F.floor(v / F.lit(end) * cells), F.lit(cells - 1)).cast("int")
    spans = x.withColumn("_cell", F.explode(F.sequence(cell(F.col("_lo")), cell(F.col("_hi")))))
    spark = items.sparkSession
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(1 << 53)).cast("double")
         / F.lit(float(1 << 53)))
    draws = spark.range(size).select(F.col("id").alias("draw_no"),
                                     F.least(F.floor(u * F.lit(float(end))), F.lit(end - 1)).alias("_u"))
    draws = draws.withColumn("_cell", cell(F.col("_u")))
    hit = draws.join(spans, "_cell").filter((F.col("_u") >= F.col("_lo"))
                                            & (F.col("_u") < F.col("_hi")))
    hit = hit.withColumn("p", F.col("_w") / F.lit(total))
    raw = F.pow(F.lit(float(n)) * F.col("p"), F.lit(-beta))
    mx = hit.agg(F.max(raw)).first()[0]
    return hit.select("draw_no", *[c for c in items.columns], "p",
                      (raw / F.lit(mx)).alias("weight"))


# Jobs -------------------------------------------------------------------------

def split_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_baseline(with_label(game_weather_job(spark, data_dir)))


def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = with_label(game_weather_job(spark, data_dir))
    return stratified_split(lab).select("gid", "homeTeam", "awayTeam", "yearID", "home_win",
                                        "split")


def priority_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    paired = paired_games_job(spark, data_dir)
    pr = F.abs(F.col("homeScore") - F.col("awayScore")) + F.lit(0.01)
    s = priority_sample(paired, pr)
    return s.select("draw_no", "gid", "p", "weight")


# Reference SQL (DuckDB) ----------------------------------------------------------

def _split_sql():
    from ballpark.plans.games import GAME_WEATHER_SQL
    return f"""
WITH g AS ({GAME_WEATHER_SQL}),
l AS (SELECT *, (homeScore > awayScore)::INTEGER AS home_win,
             CASE WHEN yearID = (SELECT max(yearID) FROM g) THEN 'test' ELSE 'train' END AS split
      FROM g),
a AS (SELECT split, count(*)::BIGINT AS games, avg(home_win) AS home_win_rate FROM l
      GROUP BY split)
SELECT split, games, home_win_rate, greatest(home_win_rate, 1 - home_win_rate)
       AS majority_baseline FROM a
"""


SPLIT_BASELINE_SQL = _split_sql()
