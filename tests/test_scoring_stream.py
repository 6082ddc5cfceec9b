"""Scoring of schedule files as they arrive. Models and games are made up for the tests."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ballpark.operators.classifiers import LogisticWeights
from ballpark.plans.home_win import HomeWinModel
from ballpark.sources import write_table
from ballpark.streaming.scoring import schedule_scoring_stream

GAMES = [("2025-04-01", "BOS", "NYA"), ("2025-04-01", "BOS", "NYA"), ("2025-04-02", "NYA", "BOS"), ("2025-04-31", "NYA", "BOS"),
         ("2025-04-03", "SEA", "BOS"), ("2025-04-03", None, "BOS"), (None, "BOS", "SEA"), ("2025-05-01", "BOS", "NYA")]


@pytest.fixture(scope="module")
def model_path(spark, scratch):
    path = f"{scratch}/scoring/forecaster"
    model = HomeWinModel("logistic", ["diff_cluster_id", "home_cluster_id", "temp"], [0.0, 1.0, 70.0], [1.0, 2.0, 0.0],
                         LogisticWeights(np.array([0.5, 1.0, 9.0]), -0.25), {"ref_year": 2024, "profile_columns": ["cluster_id"]})
    model.save(spark, f"{path}/model")
    write_table(spark.createDataFrame([("BOS", 2024, 3), ("NYA", 2024, 1)], "teamID string, yearID int, cluster_id int"),
                f"{path}/profile")
    return path


def expected():
    cluster = {"BOS": 3, "NYA": 1}
    for date, home, away in GAMES:
        if date and home and date != "2025-04-31":
            h, a = cluster.get(home, 0), cluster.get(away, 0)
            yield date, home, away, round(1 / (1 + np.exp(-(0.5 * (h - a) + (h - 1) / 2 - 0.25))), 9)


def rows(found):
    return sorted((str(r[0]), r[1], r[2], round(r[3], 9)) for r in found.collect())


@pytest.mark.parametrize("files,per_batch", [(1, None), (4, 1), (3, 2)])
def test_any_batching_and_a_restart_give_the_same_games(spark, scratch, model_path, files, per_batch):
    run = f"{scratch}/scoring/{files}"
    table = spark.createDataFrame(GAMES, "date string, homeTeam string, awayTeam string").repartition(files)
    write_table(table, f"{run}/in/schedule.parquet")
    run_once = lambda: schedule_scoring_stream(spark, f"{run}/in/schedule*.parquet", model_path, f"{run}/out", f"{run}/cp", per_batch)
    assert rows(run_once()) == sorted(expected())
    assert rows(run_once()) == sorted(expected())
    write_table(table.where("awayTeam = 'BOS' and homeTeam = 'NYA'").coalesce(1), f"{run}/in/schedule_new.parquet")
    more = sorted([*expected(), *[row for row in expected() if row[1] == "NYA"]])
    assert rows(run_once()) == more
    reasons = spark.read.parquet(f"{run}/out/quarantine").groupBy("reason").count().collect()
    assert {r.reason: r[1] for r in reasons} == {"bad date": 3, "missing homeTeam": 1}
    assert spark.read.parquet(f"{run}/out/games").where(F.col("pred_home_win_prob").isNull()).count() == 0


def test_a_missing_model_is_an_error(spark, scratch):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        schedule_scoring_stream(spark, f"{scratch}/scoring/1/in", f"{scratch}/none", f"{scratch}/scoring/o", f"{scratch}/scoring/c")
