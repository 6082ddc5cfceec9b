"""Game-log jobs: rolling form, pairing, weather, reports and quality counts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from ballpark.plans import games
from ballpark.sources.schemas import GAME_INFO, TEAM_GAMES
from conftest import assert_same_rows, duck_for

T0 = dt.datetime(2020, 1, 1)


def _log(spark, rows):
    cols = ["gid", "team", "vishome", "b_r", "source_year", "loaded_at"]
    data = [tuple(dict(zip(cols, r)).get(f.name) for f in TEAM_GAMES.fields) for r in rows]
    return spark.createDataFrame(data, TEAM_GAMES)


def test_rolling_example(spark):
    rows = [(f"AAA2019040{d}0", "AAA", "h", r, 2019, T0) for d, r in
            [(1, 3), (2, 5), (3, None), (4, 2)]]
    got = games.rolling_form(_log(spark, rows)).orderBy("date").collect()
    assert [r.roll_runs_5 for r in got] == pytest.approx([0, 3, 4, 8 / 3])
    assert [r.roll_winpct_10 for r in got] == pytest.approx([0, 1, 1, 2 / 3])


def test_rolling_form_looks_back_over_many_short_seasons(spark):
    runs = [3, 4, 0, 5, 5, 6, 1, 2, 9, 3, 4, 8, 7, 7]
    rows = [(f"CCC{2001 + i}04010", "CCC", "h", r, 2001 + i, T0) for i, r in enumerate(runs)]
    form = games.rolling_form(_log(spark, rows))
    more = [int(r > p) for p, r in zip([0, *runs], runs)]
    for i, row in enumerate(form.orderBy("date").collect()):
        last = slice(max(0, i - 10), i)
        assert row.roll_runs_10 == pytest.approx(sum(runs[last]) / max(1, min(i, 10)))
        assert row.roll_winpct_10 == pytest.approx(sum(more[last]) / max(1, min(i, 10)))
    # Only the few rows that later seasons look back on are joined, never the log itself.
    plan = form._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1


def test_rolling_crosses_seasons_and_chunks(spark):
    # Two seasons and more rows than the trailing window, so the halo between
    # chunks is exercised.
    rows = [(f"BBB{y}04{d:02d}0", "BBB", "v", (d * 7 + y) % 9, y, T0)
            for y in (2018, 2019) for d in range(1, 15)]
    got = games.rolling_form(_log(spark, rows)).orderBy("date").collect()
    runs = [r.b_r for r in got]
    for i, r in enumerate(got):
        prev = runs[max(0, i - 10):i]
        want = sum(prev) / len(prev) if prev else 0.0
        assert r.roll_runs_10 == pytest.approx(want)


def test_rolling_future_change_does_not_leak(spark):
    rows = [(f"CCC2019050{d}0", "CCC", "h", d, 2019, T0) for d in range(1, 8)]
    a = games.rolling_form(_log(spark, rows)).orderBy("date").collect()
    rows[4] = rows[4][:3] + (99,) + rows[4][4:]
    b = games.rolling_form(_log(spark, rows)).orderBy("date").collect()
    for i in range(5):
        assert a[i].roll_runs_10 == b[i].roll_runs_10
        assert a[i].roll_winpct_10 == b[i].roll_winpct_10


def test_weather_example(spark):
    info = spark.createDataFrame(
        [tuple({"gid": g, "temp": t, "loaded_at": T0 + dt.timedelta(days=k), "wind": w}
               .get(f.name) for f in GAME_INFO.fields)
         for g, t, k, w in [("g1", 50.0, 0, "calm"), ("g1", 60.0, 1, " 7 "),
                            ("g2", 80.0, 0, "7 mph")]], GAME_INFO)
    lat = {r.gid: r for r in games.weather_latest(info).collect()}
    assert lat["g1"].temp == 60.0 and lat["g1"].wind == 7.0 and lat["g2"].wind is None
    paired = spark.createDataFrame([("g1",), ("g2",), ("g3",)], "gid string")
    for c in games.PAIRED_COLUMNS[1:]:
        paired = paired.withColumn(c, F.lit(None).cast("double"))
    got = {r.gid: r.temp for r in games.game_weather(paired, games.weather_latest(info)).collect()}
    assert got == {"g1": 60.0, "g2": 80.0, "g3": 70.0}


def test_game_log_load_fails_on_empty_range(spark, sf0001):
    from ballpark.sources import Tables
    with pytest.raises(games.NoGameLogError):
        games.game_log_load(Tables(spark, sf0001).team_games, 1900, 1901)


@pytest.mark.parametrize("job,sql", [
    (games.rolling_form_job, games.ROLLING_FORM_SQL),
    (games.paired_games_job, games.PAIRED_GAMES_SQL),
    (games.weather_latest_job, games.WEATHER_LATEST_SQL),
    (games.game_weather_job, games.GAME_WEATHER_SQL),
    (games.opponent_rolling_form_job, games.OPPONENT_ROLLING_FORM_SQL),
    (games.head_to_head_job, games.HEAD_TO_HEAD_SQL),
    (games.team_season_results_job, games.TEAM_SEASON_RESULTS_SQL),
    (games.pick_backtest_job, games.PICK_BACKTEST_SQL),
    (games.game_log_quality_job, games.GAME_LOG_QUALITY_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    d = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    assert_same_rows(job(spark, d), duck_for(d), sql)


def test_a_season_of_the_log_is_written_by_many_tasks(spark, scratch):
    log = _log(spark, [(f"AAA2019{4 + i % 6:02}{1 + i % 28:02}{i}", f"T{i % 9}", "h", i, 2019, T0) for i in range(400)])
    loaded = games.game_log_load(log).coalesce(1)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        written = spark.read.parquet(games.write_game_log(loaded, f"{scratch}/written_log"))
    finally:
        spark.conf.set(coalesce, before)
    assert written.count() == 400 and len(written.inputFiles()) > 1


def test_quality_deals_out_whole_rows_before_dropping_copies(spark):
    rows = [("AAA201904010", "AAA", "h", 1, 2019, T0)] * 3 + [
        ("AAA201904010", "BBB", "v", 2, 2020, T0), ("AAA201904010", "BBB", "v", 3, 2020, T0),
        ("CCC201904010", "CCC", "h", 1, 2019, T0), ("bad", "DDD", None, None, 2019, T0)]
    quality = games.game_log_quality(_log(spark, rows))
    assert [tuple(row) for row in quality.orderBy("source_year").collect()] == [
        (2019, 5, 2, 0, 1, 1, 1, 1, 0), (2020, 2, 0, 1, 0, 0, 0, 0, 2)]
    lines = quality._jdf.queryExecution().optimizedPlan().toString().splitlines()
    wide = next(i for i, line in enumerate(lines) if "Aggregate" in line and "notes#" in line)
    assert "RepartitionByExpression" in lines[wide + 1]
