"""Season and career rankings from scaled batting, pitching and fielding
statistics.

Each statistic is min-max scaled within its season (nulls count 0), the role
subscores are means of scaled values (inverted where lower is better), and the
overall score adds the subscores of the roles a player actually filled, so it
lies in [0, 3]. Career lines weight each season by playing time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballpark.operators import group_minmax, rank_desc
from ballpark.plans.seasons import PLAYER_SEASON_SQL, player_season
from ballpark.session import new_run_dir, output_dir
from ballpark.sources import Tables, write_table

# Statistics scaled per season and how they enter each subscore.
BATTING_PARTS = ["OPS", "OBP", "SLG", "HR", "RBI"]
PITCHING_PARTS = ["ERA", "WHIP"]          # lower is better
FIELDING_PARTS = ["FPCT", "RF"]           # plus E, lower is better
SCORES = ["BattingScore", "PitchingScore", "FieldingScore", "OverallScore"]
RANKING_COLUMNS = ["yearID", "playerID", "playerName", *SCORES, "rank_in_year", "AB", "H",
                   "HR", "RBI", "OPS", "ERA", "WHIP", "FPCT", "RF"]


def scored_seasons(ps: DataFrame) -> DataFrame:
    """Player-season rows with the four scores (no rank yet)."""
    scaled = group_minmax(ps, ["yearID"], BATTING_PARTS + PITCHING_PARTS + FIELDING_PARTS
                          + ["E"], small_groups=True)
    mm = lambda c: F.col(f"mm_{c}")
    bat = sum((mm(c) for c in BATTING_PARTS), F.lit(0.0)) / len(BATTING_PARTS)
    pit = ((1 - mm("ERA")) + (1 - mm("WHIP"))) / 2
    fld = (mm("FPCT") + mm("RF") + (1 - mm("E"))) / 3
    overall = (F.when(F.col("AB") + F.col("HBP") + F.col("SF") > 0, F.col("BattingScore"))
               .otherwise(0.0)
               + F.when(F.col("IP") > 0, F.col("PitchingScore")).otherwise(0.0)
               + F.when(F.col("PO") + F.col("A") + F.col("E") > 0, F.col("FieldingScore"))
               .otherwise(0.0))
    return (scaled.withColumn("BattingScore", bat).withColumn("PitchingScore", pit)
            .withColumn("FieldingScore", fld).withColumn("OverallScore", overall)
            .drop(*[c for c in scaled.columns if c.startswith("mm_")]))


def season_rankings_full(ps: DataFrame) -> DataFrame:
    """Scored player-seasons with ``rank_in_year`` and every player-season
    column (used by careers and team scores). Ranks are joined back by score, so the
    scores are written first: computed twice, their last bits could differ."""
    spark = ps.sparkSession
    path = write_table(scored_seasons(ps), f"{new_run_dir(spark, 'season_rankings')}/scored")
    return rank_desc(spark.read.parquet(path), ["yearID"], "OverallScore", out="rank_in_year")


def season_rankings(people, batting, pitching, fielding) -> DataFrame:
    ps = player_season(people, batting, pitching, fielding)
    return season_rankings_full(ps).select(*RANKING_COLUMNS)


def career_rankings_from(ranked: DataFrame) -> DataFrame:
    """Playing-time weighted career scores. Weight: AB + HBP + SF + 3*IP
    (walks add nothing), 1 when that is 0."""
    w = F.col("AB") + F.col("HBP") + F.col("SF") + 3 * F.col("IP")
    w = F.when(w == 0, F.lit(1.0)).otherwise(w.cast("double"))
    x = ranked.withColumn("_w", w)
    agg = x.groupBy("playerID").agg(
        F.first("playerName", ignorenulls=True).alias("playerName"),
        F.min("yearID").alias("first_year"), F.max("yearID").alias("last_year"),
        *[(F.sum(F.col("_w") * F.col(s)) / F.sum("_w")).alias(f"career_{s}") for s in SCORES])
    return agg


def career_rankings(people, batting, pitching, fielding) -> DataFrame:
    ps = player_season(people, batting, pitching, fielding)
    return career_rankings_from(scored_seasons(ps))


def score_percentiles(ranked: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th-90th percentiles of the overall score per season,
    from mergeable quantile sketches (no sort of a whole season)."""
    q = F.percentile_approx("OverallScore", [0.1, 0.25, 0.5, 0.75, 0.9], accuracy)
    agg = ranked.groupBy("yearID").agg(F.count(F.lit(1)).alias("players"), q.alias("_q"))
    return agg.select("yearID", "players",
                      *[F.col("_q")[i].alias(n) for i, n in
                        enumerate(["p10", "p25", "p50", "p75", "p90"])])


# Jobs -------------------------------------------------------------------------

def _inputs(spark, data_dir):
    t = Tables(spark, data_dir)
    return t.people, t.batting, t.pitching, t.fielding


def season_rankings_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the season table, replacing an earlier version, and return it."""
    path = f"{out_dir or output_dir(spark, 'season_rankings', data_dir)}/season_rankings"
    return spark.read.parquet(write_season_rankings(season_rankings(*_inputs(spark, data_dir)), path))


def career_rankings_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the career table, replacing an earlier version, and return it."""
    path = f"{out_dir or output_dir(spark, 'career_rankings', data_dir)}/career_rankings"
    return spark.read.parquet(write_career_rankings(career_rankings(*_inputs(spark, data_dir)), path))


def score_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ps = player_season(*_inputs(spark, data_dir))
    return score_percentiles(scored_seasons(ps))


def write_season_rankings(df: DataFrame, path: str) -> str:
    """Write the season table ordered by season, then rank."""
    return write_table(df.orderBy("yearID", "rank_in_year", "playerID"), path)


def write_career_rankings(df: DataFrame, path: str) -> str:
    """Write the career table ordered by career overall score, best first."""
    return write_table(df.orderBy(F.desc("career_OverallScore"), "playerID"), path)


# Reference SQL (DuckDB) ----------------------------------------------------------

_SCORED_SQL = f"""
WITH ps AS ({PLAYER_SEASON_SQL}),
z AS (SELECT *, coalesce(OPS, 0) AS zOPS, coalesce(OBP, 0) AS zOBP, coalesce(SLG, 0) AS zSLG,
             coalesce(HR, 0)::DOUBLE AS zHR, coalesce(RBI, 0)::DOUBLE AS zRBI,
             coalesce(ERA, 0) AS zERA, coalesce(WHIP, 0) AS zWHIP,
             coalesce(FPCT, 0) AS zFPCT, coalesce(RF, 0) AS zRF, coalesce(E, 0)::DOUBLE AS zE
      FROM ps),
mm AS (SELECT yearID, min(zOPS) a1, max(zOPS) b1, min(zOBP) a2, max(zOBP) b2,
              min(zSLG) a3, max(zSLG) b3, min(zHR) a4, max(zHR) b4, min(zRBI) a5, max(zRBI) b5,
              min(zERA) a6, max(zERA) b6, min(zWHIP) a7, max(zWHIP) b7,
              min(zFPCT) a8, max(zFPCT) b8, min(zRF) a9, max(zRF) b9, min(zE) a10, max(zE) b10
       FROM z GROUP BY yearID),
s AS (SELECT z.*,
        ((CASE WHEN b1 > a1 THEN (zOPS - a1) / (b1 - a1) ELSE 0.0 END)
         + (CASE WHEN b2 > a2 THEN (zOBP - a2) / (b2 - a2) ELSE 0.0 END)
         + (CASE WHEN b3 > a3 THEN (zSLG - a3) / (b3 - a3) ELSE 0.0 END)
         + (CASE WHEN b4 > a4 THEN (zHR - a4) / (b4 - a4) ELSE 0.0 END)
         + (CASE WHEN b5 > a5 THEN (zRBI - a5) / (b5 - a5) ELSE 0.0 END)) / 5 AS BattingScore,
        ((1 - CASE WHEN b6 > a6 THEN (zERA - a6) / (b6 - a6) ELSE 0.0 END)
         + (1 - CASE WHEN b7 > a7 THEN (zWHIP - a7) / (b7 - a7) ELSE 0.0 END)) / 2
          AS PitchingScore,
        ((CASE WHEN b8 > a8 THEN (zFPCT - a8) / (b8 - a8) ELSE 0.0 END)
         + (CASE WHEN b9 > a9 THEN (zRF - a9) / (b9 - a9) ELSE 0.0 END)
         + (1 - CASE WHEN b10 > a10 THEN (zE - a10) / (b10 - a10) ELSE 0.0 END)) / 3
          AS FieldingScore
      FROM z JOIN mm USING (yearID)),
o AS (SELECT *, (CASE WHEN AB + HBP + SF > 0 THEN BattingScore ELSE 0.0 END)
               + (CASE WHEN IP > 0 THEN PitchingScore ELSE 0.0 END)
               + (CASE WHEN PO + A + E > 0 THEN FieldingScore ELSE 0.0 END) AS OverallScore
      FROM s)
"""

SEASON_RANKINGS_SQL = _SCORED_SQL + """
SELECT yearID, playerID, playerName, BattingScore, PitchingScore, FieldingScore, OverallScore,
       (rank() OVER (PARTITION BY yearID ORDER BY OverallScore DESC))::INTEGER AS rank_in_year,
       AB, H, HR, RBI, OPS, ERA, WHIP, FPCT, RF
FROM o
"""

CAREER_RANKINGS_SQL = _SCORED_SQL + """,
w AS (SELECT *, CASE WHEN AB + HBP + SF + 3 * IP = 0 THEN 1.0
                     ELSE (AB + HBP + SF + 3 * IP)::DOUBLE END AS wt FROM o)
SELECT playerID, any_value(playerName) AS playerName, min(yearID) AS first_year,
       max(yearID) AS last_year,
       sum(wt * BattingScore) / sum(wt) AS career_BattingScore,
       sum(wt * PitchingScore) / sum(wt) AS career_PitchingScore,
       sum(wt * FieldingScore) / sum(wt) AS career_FieldingScore,
       sum(wt * OverallScore) / sum(wt) AS career_OverallScore
FROM w GROUP BY playerID
"""
