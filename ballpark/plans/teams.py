"""Team-season tables: each player's primary team, usage weights, raw team
totals, usage-weighted team scores and the 49-column feature table.

A traded player's raw counts stay with each team the player played for, while the
scores go to the primary team only (the team with the most batting plus
fielding games; pitching rows are ignored).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballpark.operators import zscore
from ballpark.plans.rankings import SCORES, scored_seasons
from ballpark.plans.seasons import player_season
from ballpark.sources import Tables

TEAM_KEYS = ["teamID", "yearID"]

# Raw count columns summed per team-season: (output name, source column).
BAT_TOTALS = [("bat_G", "G"), ("bat_AB", "AB"), ("bat_R", "R"), ("bat_H", "H"),
              ("bat_2B", "doubles"), ("bat_3B", "triples"), ("bat_HR", "HR"),
              ("bat_RBI", "RBI"), ("bat_SB", "SB"), ("bat_CS", "CS"), ("bat_BB", "BB"),
              ("bat_SO", "SO"), ("bat_HBP", "HBP"), ("bat_SH", "SH"), ("bat_SF", "SF"),
              ("bat_GIDP", "GIDP")]
PIT_TOTALS = [(f"pit_{c}", c) for c in ["W", "L", "G", "GS", "CG", "SHO", "SV", "IPouts", "H",
                                        "ER", "HR", "BB", "SO", "WP", "HBP", "BK", "BFP",
                                        "GF", "R"]]
FLD_TOTALS = [(f"fld_{c}", c) for c in ["G", "PO", "A", "E", "DP", "PB", "WP", "SB", "CS"]]
TOTAL_COLUMNS = [n for n, _ in BAT_TOTALS + PIT_TOTALS + FLD_TOTALS]
SCORE_COLUMNS = [f"team_{s}" for s in SCORES] + ["team_play_weight"]
FEATURE_COLUMNS = TOTAL_COLUMNS + SCORE_COLUMNS


def primary_team(batting: DataFrame, fielding: DataFrame) -> DataFrame:
    """Per player-season, the team with the most batting plus fielding games;
    a tie goes to the smallest teamID."""
    games = (batting.select("playerID", "yearID", "teamID", "G")
             .unionByName(fielding.select("playerID", "yearID", "teamID", "G")))
    per_team = games.groupBy("playerID", "yearID", "teamID").agg(
        F.coalesce(F.sum("G"), F.lit(0)).alias("totalG"))
    best = per_team.groupBy("playerID", "yearID").agg(
        F.min(F.struct((-F.col("totalG")).alias("neg"), F.col("teamID"))).alias("_b"))
    return best.select("playerID", "yearID", F.col("_b.teamID").alias("teamID"),
                       (-F.col("_b.neg")).alias("totalG"))


def usage_weights(batting: DataFrame, fielding: DataFrame,
                  appearances: DataFrame | None) -> DataFrame:
    """Each primary player's share of the games (appearances G_all for the
    player's primary team) of all primary players of that team-season; 1.0 when that
    total is 0 or appearances are unavailable.

    Team totals are an aggregate joined back, not a window, so a team-season
    with many players never becomes a single task."""
    prim = primary_team(batting, fielding).select("playerID", "yearID", "teamID")
    if appearances is None:
        g = prim.withColumn("G_player_team", F.lit(0).cast("long"))
    else:
        app = appearances.groupBy("playerID", "yearID", "teamID").agg(
            F.sum("G_all").alias("_g"))
        g = (prim.join(app, ["playerID", "yearID", "teamID"], "left")
             .withColumn("G_player_team", F.coalesce("_g", F.lit(0)).cast("long"))
             .drop("_g"))
    team_total = g.groupBy(*TEAM_KEYS).agg(F.sum("G_player_team").alias("_T"))
    w = F.when(F.col("_T") > 0, F.col("G_player_team") / F.col("_T")).otherwise(F.lit(1.0))
    return (g.join(team_total, TEAM_KEYS)
            .select("playerID", "teamID", "yearID", "G_player_team", w.alias("usage_weight")))


def team_totals(batting: DataFrame, pitching: DataFrame, fielding: DataFrame) -> DataFrame:
    """Raw team-season sums of 16 batting, 19 pitching and 9 fielding counts;
    the three tables are stacked and grouped in one shuffle."""
    parts = []
    for df, cols in [(batting, BAT_TOTALS), (pitching, PIT_TOTALS), (fielding, FLD_TOTALS)]:
        parts.append(df.select(*TEAM_KEYS, *[F.col(src).alias(out) for out, src in cols]))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.groupBy(*TEAM_KEYS).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in TOTAL_COLUMNS])


def team_weighted_scores_from(scored: DataFrame, weights: DataFrame) -> DataFrame:
    """Usage-weighted team scores over primary players; the plain mean when
    the weights sum to 0 or less. team_play_weight counts the players."""
    x = scored.select("playerID", "yearID", *SCORES).join(
        weights.select("playerID", "yearID", "teamID", "usage_weight"),
        ["playerID", "yearID"])
    sw = F.sum("usage_weight")
    return x.groupBy(*TEAM_KEYS).agg(
        *[F.when(sw > 0, F.sum(F.col("usage_weight") * F.col(s)) / sw)
          .otherwise(F.avg(s)).alias(f"team_{s}") for s in SCORES],
        F.count(F.lit(1)).cast("double").alias("team_play_weight"))


def team_weighted_scores(people, batting, pitching, fielding, appearances) -> DataFrame:
    scored = scored_seasons(player_season(people, batting, pitching, fielding))
    return team_weighted_scores_from(scored, usage_weights(batting, fielding, appearances))


def team_features(people, batting, pitching, fielding, appearances) -> DataFrame:
    """Team totals and weighted scores side by side, one row per team-season
    in either; a side missing for a team-season gives zeros."""
    tot = team_totals(batting, pitching, fielding)
    sc = team_weighted_scores(people, batting, pitching, fielding, appearances)
    j = tot.join(sc, TEAM_KEYS, "full")
    return j.select(*TEAM_KEYS,
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in TOTAL_COLUMNS],
                    *[F.coalesce(c, F.lit(0.0)).alias(c) for c in SCORE_COLUMNS])


def team_zscores(features: DataFrame) -> DataFrame:
    """Each feature standardised over all team-seasons (population
    deviation; a constant column gives 0)."""
    return zscore(features, FEATURE_COLUMNS, keep=TEAM_KEYS)


def distinct_players(batting: DataFrame, pitching: DataFrame, fielding: DataFrame,
                     rsd: float = 0.02) -> DataFrame:
    """Approximate distinct players per team-season from HyperLogLog++
    sketches, which merge map-side; no per-team set of ids is built."""
    ids = (batting.select(*TEAM_KEYS, "playerID")
           .unionByName(pitching.select(*TEAM_KEYS, "playerID"))
           .unionByName(fielding.select(*TEAM_KEYS, "playerID")))
    return ids.groupBy(*TEAM_KEYS).agg(
        F.approx_count_distinct("playerID", rsd).cast("long").alias("players_approx"))


# Jobs -------------------------------------------------------------------------

def _all(spark, data_dir):
    t = Tables(spark, data_dir)
    return t.people, t.batting, t.pitching, t.fielding, t.optional("appearances")


def primary_team_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return primary_team(t.batting, t.fielding)


def usage_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return usage_weights(t.batting, t.fielding, t.optional("appearances"))


def team_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return team_totals(t.batting, t.pitching, t.fielding)


def team_weighted_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_weighted_scores(*_all(spark, data_dir))


def team_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_features(*_all(spark, data_dir))


def team_zscores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_zscores(team_features(*_all(spark, data_dir)))


def distinct_players_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return distinct_players(t.batting, t.pitching, t.fielding)


# Reference SQL (DuckDB) ----------------------------------------------------------

PRIMARY_TEAM_SQL = """
WITH g AS (SELECT playerID, yearID, teamID, G FROM batting
           UNION ALL SELECT playerID, yearID, teamID, G FROM fielding),
t AS (SELECT playerID, yearID, teamID, coalesce(sum(G), 0)::BIGINT AS totalG
      FROM g GROUP BY ALL)
SELECT playerID, yearID, arg_min(teamID, (-totalG, teamID)) AS teamID,
       max(totalG)::BIGINT AS totalG
FROM t GROUP BY playerID, yearID
"""

USAGE_WEIGHTS_SQL = f"""
WITH p AS ({PRIMARY_TEAM_SQL}),
a AS (SELECT playerID, yearID, teamID, sum(G_all) AS g FROM appearances GROUP BY ALL),
g AS (SELECT p.playerID, p.yearID, p.teamID, coalesce(a.g, 0)::BIGINT AS G_player_team
      FROM p LEFT JOIN a USING (playerID, yearID, teamID)),
t AS (SELECT teamID, yearID, sum(G_player_team) AS T FROM g GROUP BY ALL)
SELECT playerID, teamID, yearID, G_player_team,
       CASE WHEN T > 0 THEN G_player_team / T::DOUBLE ELSE 1.0 END AS usage_weight
FROM g JOIN t USING (teamID, yearID)
"""

_TOTAL_SUMS = ",\n       ".join(f"coalesce(sum({c}), 0)::BIGINT AS {c}" for c in TOTAL_COLUMNS)
_STACK = (
    "SELECT teamID, yearID, " + ", ".join(f"{src} AS {out}" for out, src in BAT_TOTALS) + ", "
    + ", ".join(f"NULL::BIGINT AS {o}" for o, _ in PIT_TOTALS + FLD_TOTALS) + " FROM batting"
    + " UNION ALL SELECT teamID, yearID, "
    + ", ".join(f"NULL::BIGINT AS {o}" for o, _ in BAT_TOTALS) + ", "
    + ", ".join(f"{src} AS {out}" for out, src in PIT_TOTALS) + ", "
    + ", ".join(f"NULL::BIGINT AS {o}" for o, _ in FLD_TOTALS) + " FROM pitching"
    + " UNION ALL SELECT teamID, yearID, "
    + ", ".join(f"NULL::BIGINT AS {o}" for o, _ in BAT_TOTALS + PIT_TOTALS) + ", "
    + ", ".join(f"{src} AS {out}" for out, src in FLD_TOTALS) + " FROM fielding")

TEAM_TOTALS_SQL = f"""
SELECT teamID, yearID,
       {_TOTAL_SUMS}
FROM ({_STACK}) GROUP BY teamID, yearID
"""


def _weighted_scores_sql() -> str:
    from ballpark.plans.rankings import _SCORED_SQL
    return _SCORED_SQL + f""",
u AS ({USAGE_WEIGHTS_SQL}),
x AS (SELECT o.*, u.teamID, u.usage_weight FROM o JOIN u USING (playerID, yearID))
SELECT teamID, yearID,
       CASE WHEN sum(usage_weight) > 0 THEN sum(usage_weight * BattingScore) / sum(usage_weight)
            ELSE avg(BattingScore) END AS team_BattingScore,
       CASE WHEN sum(usage_weight) > 0 THEN sum(usage_weight * PitchingScore) / sum(usage_weight)
            ELSE avg(PitchingScore) END AS team_PitchingScore,
       CASE WHEN sum(usage_weight) > 0 THEN sum(usage_weight * FieldingScore) / sum(usage_weight)
            ELSE avg(FieldingScore) END AS team_FieldingScore,
       CASE WHEN sum(usage_weight) > 0 THEN sum(usage_weight * OverallScore) / sum(usage_weight)
            ELSE avg(OverallScore) END AS team_OverallScore,
       count(*)::DOUBLE AS team_play_weight
FROM x GROUP BY teamID, yearID
"""


TEAM_WEIGHTED_SCORES_SQL = _weighted_scores_sql()

TEAM_FEATURES_SQL = f"""
WITH tt AS ({TEAM_TOTALS_SQL}), ws AS ({TEAM_WEIGHTED_SCORES_SQL})
SELECT coalesce(tt.teamID, ws.teamID) AS teamID, coalesce(tt.yearID, ws.yearID) AS yearID,
       {", ".join(f"coalesce(tt.{c}, 0)::BIGINT AS {c}" for c in TOTAL_COLUMNS)},
       {", ".join(f"coalesce(ws.{c}, 0.0) AS {c}" for c in SCORE_COLUMNS)}
FROM tt FULL JOIN ws ON tt.teamID = ws.teamID AND tt.yearID = ws.yearID
"""

TEAM_ZSCORES_SQL = f"""
WITH f AS ({TEAM_FEATURES_SQL}),
s AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}"
                        for c in FEATURE_COLUMNS)} FROM f)
SELECT teamID, yearID,
       {", ".join(f"CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} ELSE 0.0 END AS {c}"
                  for c in FEATURE_COLUMNS)}
FROM f, s
"""
