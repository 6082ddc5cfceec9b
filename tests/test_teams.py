"""Team-season tables and profiles."""

import math
import os

import pytest
from pyspark.sql import functions as F

from ballpark.plans import profiles, teams
from ballpark.sources.schemas import APPEARANCES, BATTING, FIELDING
from conftest import assert_same_rows, duck_for


def _frame(spark, schema, cols, rows):
    data = [tuple(dict(zip(cols, r)).get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def test_primary_team_tie_and_sum(spark):
    bat = _frame(spark, BATTING, ["playerID", "yearID", "stint", "teamID", "G"],
                 [("p", 2000, 1, "BBB", 10), ("p", 2000, 2, "AAA", 4),
                  ("q", 2000, 1, "ZZZ", 5), ("q", 2000, 2, "YYY", 5)])
    fld = _frame(spark, FIELDING, ["playerID", "yearID", "stint", "teamID", "G", "POS"],
                 [("p", 2000, 2, "AAA", 6, "C")])
    got = {r.playerID: (r.teamID, r.totalG) for r in teams.primary_team(bat, fld).collect()}
    assert got == {"p": ("AAA", 10), "q": ("YYY", 5)}


def test_team_score_weights(spark):
    scored = spark.createDataFrame(
        [("a", 2000, 0.8, 0.8, 0.8, 0.8), ("b", 2000, 0.4, 0.4, 0.4, 0.4)],
        "playerID string, yearID int, BattingScore double, PitchingScore double, "
        "FieldingScore double, OverallScore double")
    bat = _frame(spark, BATTING, ["playerID", "yearID", "stint", "teamID", "G"],
                 [("a", 2000, 1, "T", 30), ("b", 2000, 1, "T", 10)])
    fld = _frame(spark, FIELDING, [], [])
    app = _frame(spark, APPEARANCES, ["playerID", "yearID", "teamID", "G_all"],
                 [("a", 2000, "T", 30), ("b", 2000, "T", 10)])
    w = teams.usage_weights(bat, fld, app)
    assert sum(r.usage_weight for r in w.collect()) == pytest.approx(1.0)
    r = teams.team_weighted_scores_from(scored, w).first()
    assert r.team_BattingScore == pytest.approx(0.7) and r.team_play_weight == 2.0
    r = teams.team_weighted_scores_from(scored, teams.usage_weights(bat, fld, None)).first()
    assert r.team_BattingScore == pytest.approx(0.6)


def test_zscore_example(spark):
    from ballpark.operators import zscore
    df = spark.createDataFrame([("a", 1.0, 5.0), ("b", 3.0, 5.0)], "k string, x double, y double")
    got = sorted((r.k, r.x, r.y) for r in zscore(df, ["x", "y"], keep=["k"]).collect())
    assert got == [("a", -1.0, 0.0), ("b", 1.0, 0.0)]


def test_distinct_players_close(spark, sf001):
    from ballpark.sources import Tables
    t = Tables(spark, sf001)
    approx = teams.distinct_players(t.batting, t.pitching, t.fielding)
    ids = (t.batting.select("teamID", "yearID", "playerID")
           .unionByName(t.pitching.select("teamID", "yearID", "playerID"))
           .unionByName(t.fielding.select("teamID", "yearID", "playerID")))
    exact = ids.groupBy("teamID", "yearID").agg(F.countDistinct("playerID").alias("n"))
    rows = approx.join(exact, ["teamID", "yearID"], "full").collect()
    errs = [abs(r.players_approx - r.n) / r.n for r in rows]
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_profile_is_fixed_point(spark, sf001):
    prof, model = profiles.team_profile_tables(spark, sf001)
    rows = prof.collect()
    k = model.k
    assert k == 8
    feats = teams.team_zscores_job(spark, sf001).collect()
    z = {(r.teamID, r.yearID): [r[c] for c in teams.FEATURE_COLUMNS] for r in feats}
    members = {i: [] for i in range(k)}
    for r in rows:
        d = [r[f"cluster_dist_{i}"] for i in range(k)]
        assert r.cluster_id == d.index(min(d))
        assert sum(r[f"cluster_oh_{i}"] for i in range(k)) == 1
        members[r.cluster_id].append(z[(r.teamID, r.yearID)])
    for i, pts in members.items():
        assert pts, "empty cluster"
        mean = [sum(col) / len(pts) for col in zip(*pts)]
        assert math.dist(mean, model.centers[i]) < 1e-6


def test_profile_model_round_trip(spark, sf0001, scratch):
    prof, model = profiles.team_profile_tables(spark, sf0001)
    path = model.save(spark, f"{scratch}/profile_model")
    again = profiles.ProfileModel.load(spark, path)
    assert again.centers == model.centers and again.features == model.features


@pytest.mark.parametrize("job,sql", [
    (teams.primary_team_job, teams.PRIMARY_TEAM_SQL),
    (teams.usage_weights_job, teams.USAGE_WEIGHTS_SQL),
    (teams.team_totals_job, teams.TEAM_TOTALS_SQL),
    (teams.team_weighted_scores_job, teams.TEAM_WEIGHTED_SCORES_SQL),
    (teams.team_features_job, teams.TEAM_FEATURES_SQL),
    (teams.team_zscores_job, teams.TEAM_ZSCORES_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    d = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    assert_same_rows(job(spark, d), duck_for(d), sql)
