"""Player-season tables, scores, ranks and careers."""

import os

import pytest
from pyspark.sql import functions as F

from ballpark.plans import rankings, seasons
from ballpark.sources.schemas import BATTING, FIELDING, PEOPLE, PITCHING
from conftest import assert_same_rows, duck_for


def _frame(spark, schema, cols, rows):
    data = [tuple(dict(zip(cols, r)).get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def test_mean_of_ratios(spark):
    bat = _frame(spark, BATTING, ["playerID", "yearID", "stint", "teamID", "AB", "H"],
                 [("p", 2000, 1, "T", 1, 1), ("p", 2000, 2, "T", 9, 0)])
    r = seasons.batting_season(bat).collect()[0]
    assert r.AVG == pytest.approx(0.5)
    assert r.stints == 2 and r.AB == 10


def test_scores_hand_case(spark):
    bat = _frame(spark, BATTING, ["playerID", "yearID", "stint", "teamID", "AB", "H"],
                 [("a", 2000, 1, "T", 100, 30), ("b", 2000, 1, "T", 100, 20)])
    empty_p = _frame(spark, PITCHING, [], [])
    empty_f = _frame(spark, FIELDING, [], [])
    people = _frame(spark, PEOPLE, ["playerID", "nameFirst", "nameLast"],
                    [("a", " Ann ", "Lee"), ("b", None, "Bo")])
    got = {r.playerID: r for r in
           rankings.season_rankings(people, bat, empty_p, empty_f).collect()}
    assert got["a"].BattingScore == pytest.approx(0.6)
    assert got["a"].OverallScore == pytest.approx(0.6)
    assert got["b"].OverallScore == pytest.approx(0.0)
    assert got["a"].PitchingScore == pytest.approx(1.0)
    assert got["a"].FieldingScore == pytest.approx(1 / 3)
    assert got["a"].rank_in_year == 1 and got["b"].rank_in_year == 2
    assert got["a"].playerName == "Ann Lee" and got["b"].playerName == "Bo"


def test_career_weights(spark):
    bat = _frame(spark, BATTING, ["playerID", "yearID", "stint", "teamID", "AB", "BB"],
                 [("p", 2000, 1, "T", 100, 50), ("p", 2001, 1, "T", 300, 0)])
    ranked = (seasons.player_season(_frame(spark, PEOPLE, [], []), bat,
                                    _frame(spark, PITCHING, [], []),
                                    _frame(spark, FIELDING, [], []))
              .withColumn("BattingScore", F.when(F.col("yearID") == 2000, 0.2).otherwise(0.6))
              .withColumn("PitchingScore", F.lit(0.0)).withColumn("FieldingScore", F.lit(0.0))
              .withColumn("OverallScore", F.col("BattingScore")))
    r = rankings.career_rankings_from(ranked).collect()[0]
    assert r.career_BattingScore == pytest.approx(0.5)
    assert (r.first_year, r.last_year) == (2000, 2001)


def test_scores_in_range(spark, sf001):
    df = rankings.season_rankings_job(spark, sf001)
    r = df.agg(F.min("BattingScore"), F.max("BattingScore"), F.min("OverallScore"),
               F.max("OverallScore")).first()
    assert 0 <= r[0] and r[1] <= 1 and 0 <= r[2] and r[3] <= 3


def test_percentiles_within_one_percent(spark, sf001):
    pct = {r.yearID: r for r in rankings.score_percentiles_job(spark, sf001).collect()}
    ranked = rankings.season_rankings_job(spark, sf001).select("yearID", "OverallScore")
    by_year = {}
    for r in ranked.collect():
        by_year.setdefault(r.yearID, []).append(r.OverallScore)
    for y, scores in by_year.items():
        scores.sort()
        n = len(scores)
        assert pct[y].players == n
        for q, name in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            v = getattr(pct[y], name)
            assert v in scores
            lo = sum(1 for s in scores if s < v)
            hi = sum(1 for s in scores if s <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


@pytest.mark.parametrize("job,sql", [
    (seasons.batting_season_job, seasons.BATTING_SEASON_SQL),
    (seasons.pitching_season_job, seasons.PITCHING_SEASON_SQL),
    (seasons.fielding_season_job, seasons.FIELDING_SEASON_SQL),
    (seasons.player_season_job, seasons.PLAYER_SEASON_SQL),
    (rankings.season_rankings_job, rankings.SEASON_RANKINGS_SQL),
    (rankings.career_rankings_job, rankings.CAREER_RANKINGS_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    d = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    assert_same_rows(job(spark, d), duck_for(d), sql)
