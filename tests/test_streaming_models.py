"""Streaming ingestion, home-win models and forecast laws, plan shape."""

import os

import pytest
from pyspark.sql import functions as F

from ballpark.plans import games, models, rankings
from ballpark.streaming import ingest
from conftest import assert_same_rows, duck_for


@pytest.mark.parametrize("job,sql", [
    (ingest.dedupe_stream_job, ingest.GAME_LOG_DEDUPE_SQL),
    (ingest.daily_runs_stream_job, ingest.DAILY_TEAM_RUNS_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_streams_match_sql(spark, job, sql, folder):
    d = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    assert_same_rows(job(spark, d), duck_for(d), sql)


def test_dedupe_restart_neither_loses_nor_repeats(spark, sf0001, scratch):
    target, cp = f"{scratch}/dedupe_restart/table", f"{scratch}/dedupe_restart/cp"
    first = ingest.dedupe_stream(spark, sf0001, target, cp).count()
    again = ingest.dedupe_stream(spark, sf0001, target, cp).count()
    assert first == again


@pytest.mark.parametrize("files,per_batch", [(1, None), (3, 1)])
def test_streams_take_part_files_in_any_order(spark, sf0001, scratch, files, per_batch):
    run, log = f"{scratch}/parts/{files}", spark.read.parquet(f"{sf0001}/team_games.parquet")
    for i in range(2):  # the second file brings rows of days that are settled already
        log.where(F.crc32("gid") % 2 != i).repartition(files).write.parquet(f"{run}/in/team_games_{i}.parquet")
        for _ in range(2):
            found = ingest.daily_runs_stream(spark, f"{run}/in", f"{run}/days", f"{run}/days_cp", per_batch)
            once = ingest.dedupe_stream(spark, f"{run}/in", f"{run}/once", f"{run}/once_cp", per_batch)
            if i:
                assert_same_rows(found, duck_for(sf0001), ingest.DAILY_TEAM_RUNS_SQL)
                assert_same_rows(once, duck_for(sf0001), ingest.GAME_LOG_DEDUPE_SQL)


@pytest.fixture(scope="module")
def ctx(spark, sf0001):
    return models.season_context(spark, sf0001)


def test_probabilities_and_splits(spark, sf0001, ctx):
    acc = {r.split: r for r in models.home_win_logistic_job(spark, sf0001).collect()}
    assert set(acc) == {"train", "test"}
    assert all(0.0 <= r.accuracy <= 1.0 for r in acc.values())
    pred = models.test_season_predictions_job(spark, sf0001)
    r = pred.agg(F.min("pred_home_win_prob"), F.max("pred_home_win_prob"), F.count("*")).first()
    assert 0.0 <= r[0] <= r[1] <= 1.0 and r[2] == acc["test"].rows
    assert pred.filter(F.abs(F.col("pred_home_win_pct") - 100 * F.col("pred_home_win_prob"))
                       > 1e-9).count() == 0


def test_forecast_laws(spark, sf0001, ctx):
    fc = models.season_forecast_job(spark, sf0001)
    per_pair = fc.groupBy("homeTeam", "awayTeam").agg(
        F.countDistinct("pred_home_win_prob").alias("k"))
    assert per_pair.filter(F.col("k") > 1).count() == 0
    st = models.forecast_standings_job(spark, sf0001)
    assert st.agg(F.sum("expected_wins")).first()[0] == pytest.approx(fc.count())
    ps = {(r.homeTeam, r.awayTeam): r.prob for r in
          models.pairing_scores_job(spark, sf0001).collect()}
    for r in fc.limit(50).collect():
        if (r.homeTeam, r.awayTeam) in ps:
            assert r.pred_home_win_prob == pytest.approx(ps[(r.homeTeam, r.awayTeam)])


def test_cards_lists_are_top_ten(spark, sf0001, ctx):
    cards = models.matchup_cards_job(spark, sf0001).collect()
    for c in cards:
        assert c.found and len(c.home_players) <= 10 and len(c.away_players) <= 10
        w = [p.WAR_basic_total for p in c.home_players if p.WAR_basic_total is not None]
        assert w == sorted(w, reverse=True)


@pytest.mark.parametrize("job", [rankings.score_percentiles_job,
                                 games.rolling_form_job, games.pick_backtest_job])
def test_plans_stay_in_the_jvm(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_backtest_scores_both_models_each_season(spark):
    rows = [(2000 + i % 3, float(i % 7), int(i % 7 > 3)) for i in range(90)]
    table = spark.createDataFrame(rows, "yearID int, form double, home_win int")
    found = models.rolling_origin_backtest(table, ["form"], trees=20).collect()
    assert sorted((row.yearID, row.model, row.rows) for row in found) == [
        (year, model, 30) for year in (2001, 2002) for model in ("baseline", "boosted", "logistic")]
    assert all(row.accuracy == 1 for row in found if row.model == "boosted")


def test_forecast_features_need_no_game_log(spark, sf0001, monkeypatch):
    def no_games(*_):
        raise AssertionError("the game log was read")

    monkeypatch.setattr(models, "_CONTEXTS", {})
    monkeypatch.setattr(models, "paired_from_log", no_games)
    found = models.forecast_features_job(spark, sf0001)
    assert found.count() > 0 and {"home_cluster_id", "away_roll_runs_5", "windspeed"} <= set(found.columns)
