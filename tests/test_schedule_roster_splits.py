"""Schedules, rosters, splits, sampling, loading and the upsert."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ballpark.plans import loading, splits
from conftest import assert_same_rows, duck_for


def test_stratified_split_sizes_and_stability(spark, sf001):
    from ballpark.plans.games import game_weather_job, with_label
    lab = with_label(game_weather_job(spark, sf001))
    a = splits.stratified_split(lab)
    counts = {(r.home_win, r.split): r["count"] for r in a.groupBy("home_win", "split")
              .count().collect()}
    for label in (0, 1):
        m = counts.get((label, "test"), 0) + counts.get((label, "train"), 0)
        assert abs(counts.get((label, "test"), 0) - round(0.2 * m)) <= 1
    b = splits.stratified_split(lab.repartition(5))
    key = ["gid", "homeTeam", "awayTeam", "homeScore", "awayScore", "home_roll_runs_5",
           "away_roll_runs_5", "temp"]
    ta = a.groupBy(*key, "split").count()
    tb = b.groupBy(*key, "split").count()
    assert ta.exceptAll(tb).count() == 0


def test_priority_sample_weights(spark, sf0001):
    from ballpark.plans.games import paired_games_job
    items = paired_games_job(spark, sf0001)
    pr = F.abs(F.col("homeScore") - F.col("awayScore")) + F.lit(0.01)
    s = splits.priority_sample(items, pr, size=500).collect()
    assert sorted(r.draw_no for r in s) == list(range(500))
    n = items.count()
    total = items.select(F.pow(pr, 0.6).alias("w")).agg(F.sum("w")).first()[0]
    raw = [(n * r.p) ** -0.4 for r in s]
    for r, x in zip(s, raw):
        assert r.weight == pytest.approx(x / max(raw), abs=1e-9)
        prio = (abs(r.homeScore - r.awayScore) + 0.01) ** 0.6
        assert r.p == pytest.approx(prio / total, rel=1e-9)


def test_upsert_is_idempotent_and_order_free(spark, sf0001, scratch):
    from ballpark.sources import Tables
    log = Tables(spark, sf0001).team_games
    a, b = f"{scratch}/up_a", f"{scratch}/up_b"
    for y in (2016, 2014, 2015):
        loading.upsert(spark, a, log.filter(F.col("source_year") == y))
    loading.upsert(spark, a, log.filter(F.col("source_year") == 2015))
    loading.upsert(spark, b, log.filter(F.col("source_year").between(2014, 2016)))
    ta, tb = loading.read_current(spark, a), loading.read_current(spark, b)
    assert ta.exceptAll(tb).count() == 0 and tb.exceptAll(ta).count() == 0


@pytest.mark.parametrize("job,sql", [
    (splits.split_baseline_job, splits.SPLIT_BASELINE_SQL),
    (loading.season_tables_load_job, loading.SEASON_TABLES_LOAD_SQL),
    (loading.game_log_upsert_job, loading.GAME_LOG_UPSERT_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, job, sql, folder):
    d = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    assert_same_rows(job(spark, d), duck_for(d), sql)
