"""Park factors, team strengths, calibration and matchup replies. Rows are made up for the tests."""

import json
import os

import numpy as np
import pytest

from ballpark.plans import models, strengths
from conftest import assert_same_rows, duck_for

PAIRED = "yearID int, homeTeam string, awayTeam string, homeScore long, awayScore long"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_park_factors_match_sql(spark, folder):
    path = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    assert_same_rows(strengths.park_factors_job(spark, path), duck_for(path), strengths.PARK_FACTORS_SQL)


def test_park_factors_of_odd_seasons(spark):
    games = spark.createDataFrame([(2014, "A", "B", 3, 1), (2014, "B", "A", 0, 0), (2015, "A", "A", 1, 1)], PAIRED)
    found = {(r.team, r.yearID): tuple(r)[2:] for r in strengths.park_factors(games).collect()}
    assert found == {("A", 2014): (1, 1, 4, 0, None), ("B", 2014): (1, 1, 0, 4, 0), ("A", 2015): (1, 1, 2, 2, 1)}


def test_team_strengths(spark):
    one = spark.createDataFrame([(2014, "A", "B", 3, 1)], PAIRED)
    found = {r.team: r for r in strengths.team_strengths(one).collect()}
    assert (found["A"].win_chance, found["B"].win_chance) == pytest.approx((0.572789, 0.427211), abs=1e-6)
    assert found["A"].home_win_chance == pytest.approx(0.572789, abs=1e-6)
    rng = np.random.default_rng(1)
    rows = [(int(2014 + i % 2), "ABCDE"[a], "ABCDE"[b], int(a * 2 + rng.integers(5)), int(b + rng.integers(5)))
            for i, (a, b) in enumerate(rng.integers(0, 5, (400, 2)))]
    found = strengths.team_strengths(spark.createDataFrame(rows, PAIRED)).collect()
    for year in (2014, 2015):
        s = {r.team: np.log(r.win_chance / (1 - r.win_chance)) for r in found if r.yearID == year}
        h = next(np.log(r.home_win_chance / (1 - r.home_win_chance)) for r in found if r.yearID == year)
        slope = {**{team: -x for team, x in s.items()}, "home": -h}
        for y, home, away, x, z in rows:
            if y == year:
                error = (x > z) + 0.5 * (x == z) - 1 / (1 + np.exp(-(h + s[home] - s[away])))
                slope[home] += error
                slope[away] -= error
                slope["home"] += error
        assert list(slope.values()) == pytest.approx([0] * 6, abs=1e-7)
        assert sum(r.games for r in found if r.yearID == year) == sum(
            1 + (home != away) for y, home, away, _, _ in rows if y == year)
    assert strengths.team_strengths(one.limit(0)).count() == 0


def test_replies_keep_names_and_nulls(spark):
    player = ("p1", 'O"Neil ', None, "A", None)
    cards = spark.createDataFrame(
        [("A", "B", True, 0.25, [player], []), ("B", "A", False, None, [], [])],
        "homeTeam string, awayTeam string, found boolean, probability double, "
        + ", ".join(f"{side}_players array<struct<playerID:string,nameLast:string,nameFirst:string,teamID:string,"
                    "WAR_basic_total:double>>" for side in ("home", "away")))
    requests = spark.createDataFrame([("A", "B"), ("B", "A"), ("A", "Ü")], "homeTeam string, awayTeam string")
    found = {r.homeTeam + r.awayTeam: (r.found, json.loads(r.reply)) for r in models.matchup_replies(cards, requests).collect()}
    assert found["AB"] == (True, {"probability": 0.25, "away_players": [], "home_players": [
        {"playerID": "p1", "nameLast": 'O"Neil ', "nameFirst": None, "teamID": "A", "WAR_basic_total": None}]})
    assert found["BA"] == found["AÜ"] == (False, {"error": "Matchup not found"})
    answers = models.answered(requests, spark.createDataFrame([("2025-04-02", "A", "B", 0.3), ("2025-04-01", "A", "B", 0.4)],
                              "date string, homeTeam string, awayTeam string, pred_home_win_prob double")).collect()
    assert {r.homeTeam + r.awayTeam: (r.found, r.probability) for r in answers} == {
        "AB": (True, 0.4), "BA": (False, None), "AÜ": (False, None)}
