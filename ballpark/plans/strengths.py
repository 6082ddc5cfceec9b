"""What a season's results say beyond wins: how much a park lifts scoring, and how strong each
team is given whom it met and where."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballpark.plans.games import PAIRED_GAMES_SQL, paired_games_job


def park_factors(paired: DataFrame) -> DataFrame:
    """Per team and season the runs of both sides in its home and its away games, and park_factor, the
    runs per home game divided by those per away game (null where that can't be formed)."""
    runs = F.col("homeScore") + F.col("awayScore")
    sides = F.explode(F.array(F.struct(F.col("homeTeam").alias("team"), F.lit(1).alias("home")),
                              F.struct(F.col("awayTeam").alias("team"), F.lit(0).alias("home"))))
    rows = paired.select("yearID", runs.alias("runs"), sides.alias("side")).select("yearID", "runs", "side.*")
    home, away = F.col("home") == 1, F.col("home") == 0
    sums = rows.groupBy("team", "yearID").agg(
        F.count_if(home).alias("home_games"), F.count_if(away).alias("away_games"),
        F.coalesce(F.sum(F.when(home, F.col("runs"))), F.lit(0)).alias("home_runs"),
        F.coalesce(F.sum(F.when(away, F.col("runs"))), F.lit(0)).alias("away_runs"))
    factor = (F.col("home_runs") / F.col("home_games")) / (F.col("away_runs") / F.col("away_games"))
    usable = (F.col("home_games") > 0) & (F.col("away_games") > 0) & (F.col("away_runs") > 0)
    return sums.withColumn("park_factor", F.when(usable, factor))


STRENGTHS = "yearID int, team string, games long, win_chance double, home_win_chance double"


def _season_strengths(pairs: pd.DataFrame) -> pd.DataFrame:
    """Strengths of one season from its pairings (games and points of the home side), by Newton's method."""
    teams = np.unique(pairs[["homeTeam", "awayTeam"]])
    home, away = (np.searchsorted(teams, pairs[c].to_numpy(object)) for c in ("homeTeam", "awayTeam"))
    games, points = pairs["games"].to_numpy(float), pairs["points"].to_numpy(float)
    x = np.zeros((len(pairs), len(teams) + 1))
    every = np.arange(len(pairs))
    np.add.at(x, (every, home), 1)
    np.add.at(x, (every, away), -1)
    x[:, -1] = 1
    value = lambda w: (games * np.logaddexp(0, x @ w) - points * (x @ w)).sum() + w @ w / 2
    weights = np.zeros(len(teams) + 1)
    while True:
        p = 1 / (1 + np.exp(-(x @ weights)))
        slope = x.T @ (games * p - points) + weights
        step = np.linalg.solve((x.T * (games * p * (1 - p))) @ x + np.eye(len(weights)), slope)
        if np.abs(step).max() < 1e-12:
            break
        while value(weights - step) > value(weights) + 1e-9 and np.abs(step).max() > 1e-12:
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-10:
            break
    chances = 1 / (1 + np.exp(-weights))
    counts = np.bincount(np.r_[home, away[away != home]], np.r_[games, games[away != home]], len(teams))
    return pd.DataFrame({"yearID": pairs["yearID"].iloc[0], "team": teams, "games": counts.astype(int),
                         "win_chance": chances[:-1], "home_win_chance": chances[-1]})


def team_strengths(paired: DataFrame) -> DataFrame:
    """Per season and team its games, its chance against an average team on neutral ground, and the
    season's chance of a home win between equal teams, from a logistic model of strengths and home
    advantage with unit priors. A tie counts half.

    Games are first summed by pairing, so that a season is a table of its pairs of teams, however many
    games they play."""
    point = (F.when(F.col("homeScore") > F.col("awayScore"), 1.0)
             .when(F.col("homeScore") == F.col("awayScore"), 0.5).otherwise(0.0))
    pairs = paired.groupBy("yearID", "homeTeam", "awayTeam").agg(F.count("*").alias("games"), F.sum(point).alias("points"))
    return pairs.groupBy("yearID").applyInPandas(_season_strengths, STRENGTHS)


# Jobs -------------------------------------------------------------------------

def park_factors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return park_factors(paired_games_job(spark, data_dir))


def team_strengths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_strengths(paired_games_job(spark, data_dir))


# Reference SQL (DuckDB) ----------------------------------------------------------

PARK_FACTORS_SQL = f"""
WITH g AS ({PAIRED_GAMES_SQL}),
s AS (SELECT homeTeam AS team, yearID, 1 AS h, homeScore + awayScore AS runs FROM g
      UNION ALL SELECT awayTeam, yearID, 0, homeScore + awayScore FROM g),
t AS (SELECT team, yearID, count(*) FILTER (WHERE h = 1) AS home_games, count(*) FILTER (WHERE h = 0) AS away_games,
             coalesce(sum(runs) FILTER (WHERE h = 1), 0)::BIGINT AS home_runs,
             coalesce(sum(runs) FILTER (WHERE h = 0), 0)::BIGINT AS away_runs
      FROM s GROUP BY team, yearID)
SELECT *, CASE WHEN home_games > 0 AND away_games > 0 AND away_runs > 0
               THEN (home_runs / home_games) / (away_runs / away_games) END AS park_factor
FROM t
"""
