"""Game-log jobs: loading, rolling team form, pairing home and visitor rows,
weather, per-game reports and data-quality counts.

The log has one row per team side per game. Rolling form runs per team over
all of its rows in date order, across seasons, before pairing. One team may
hold a large share of the rows, so windows cover team-years, not whole teams.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballpark.functions import gid_date, plain_number
from ballpark.operators import latest_per_key, sequence_stats
from ballpark.session import output_dir
from ballpark.sources import Tables, stored, write_table
from ballpark.sources.schemas import TEAM_GAMES

log = logging.getLogger(__name__)

ROLL = ["roll_runs_5", "roll_runs_10", "roll_winpct_10"]
WEATHER = ["temp", "wind", "humidity", "windspeed"]
#: Rows before a game that its rolling form depends on: ten, and the one that the first of them is compared with.
LOOK_BACK = 11
#: Parts of a season of the log that different tasks may write.
SEASON_PARTS = 64
PAIRED_COLUMNS = ["gid", "date", "yearID", "homeTeam", "awayTeam", "homeScore", "awayScore",
                  *[f"home_{c}" for c in ROLL], *[f"away_{c}" for c in ROLL]]


class NoGameLogError(ValueError):
    """No game-log row falls in the requested season range."""


def game_log_load(team_games: DataFrame, start_year: int = 2014,
                  end_year: int = 2024) -> DataFrame:
    """Rows of the season files ``start_year``..``end_year`` (inclusive),
    unchanged, stamped with ``yearID`` = the file's season. Warns for each
    season without rows and fails when the range holds none."""
    rows = team_games.filter(F.col("source_year").between(start_year, end_year))
    present = {r[0]: r[1] for r in rows.groupBy("source_year").count().collect()}
    if not present:
        raise NoGameLogError(f"no game-log rows for seasons {start_year}-{end_year}")
    for y in range(start_year, end_year + 1):
        if y not in present:
            log.warning("game log: no rows for season %s", y)
    return rows.withColumn("yearID", F.col("source_year"))


def write_game_log(loaded: DataFrame, path: str) -> str:
    """Write the loaded log partitioned by season (dynamic overwrite, so only
    the seasons present are replaced). Each season is dealt over many tasks first:
    a writing task sorts its rows by season, and those of a large file are too many."""
    part = F.pmod(F.xxhash64("gid", "team", "loaded_at"), F.lit(SEASON_PARTS))
    return write_table(loaded.repartition("yearID", part), path, partition_by=["yearID"])


def rolling_form(loaded: DataFrame) -> DataFrame:
    """Per team-game row with a valid game date: the team's mean runs over its
    previous 5 and 10 rows and its share of the previous 10 rows in which it
    scored more than in the row before; 0 for a team's first row.

    Each team-year is a window of its own, which also gets copies of the last
    rows before it, as many as its first row looks back on."""
    x = loaded.select("gid", "team", "vishome", gid_date("gid").alias("date"), "b_r", "loaded_at").filter(
        F.col("date").isNotNull()).withColumn("_year", F.year("date"))
    order = ["date", "gid", "loaded_at", "b_r", "vishome"]
    latest = [F.col(c).desc_nulls_last() for c in order]
    place = lambda: F.row_number().over(Window.partitionBy("team", "_year").orderBy(*latest))
    ends = x.withColumn("_place", place()).filter(F.col("_place") <= LOOK_BACK).drop("_place")
    ends = stored(ends, "season_ends")
    years = ends.select("team", F.col("_year").alias("_next")).distinct()
    before = (ends.join(years, "team").filter(F.col("_next") > F.col("_year")).drop("_year").withColumnRenamed("_next", "_year")
              .withColumn("_place", place()).filter(F.col("_place") <= LOOK_BACK).drop("_place"))
    rows = x.withColumn("_own", F.lit(True)).unionByName(before.withColumn("_own", F.lit(False)))
    w = Window.partitionBy("team", "_year").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    mean = lambda value, n: F.coalesce(F.avg(value).over(w.rowsBetween(-n, -1)), F.lit(0.0))
    runs, last = F.coalesce("b_r", F.lit(0)), F.coalesce(F.lag("b_r").over(w), F.lit(0))
    rows = rows.withColumn("_more", F.when(F.col("b_r") > last, 1).otherwise(0))
    return rows.select("gid", "team", "vishome", "date", "b_r", "loaded_at", "_own", mean(runs, 5).alias(ROLL[0]),
                       mean(runs, 10).alias(ROLL[1]), mean(F.col("_more"), 10).alias(ROLL[2])).filter("_own").drop("_own")


def paired_games(rolling: DataFrame) -> DataFrame:
    """Each home row ('h') paired with each visitor row ('v') of its game id;
    a game lacking either side gives nothing. The rows are written first, as both
    sides read them."""
    rolling = stored(rolling, "rolling_form")
    side = lambda v, p: rolling.filter(F.col("vishome") == v).select(
        "gid", F.col("date").alias(f"{p}_date"), F.col("team").alias(f"{p}Team"),
        F.coalesce("b_r", F.lit(0)).alias(f"{p}Score"), *[F.col(c).alias(f"{p}_{c}")
                                                           for c in ROLL])
    h, a = side("h", "home"), side("v", "away")
    g = h.join(a, "gid")
    return g.select("gid", F.col("home_date").alias("date"),
                    F.year("home_date").alias("yearID"), *PAIRED_COLUMNS[3:])


def paired_from_log(team_games: DataFrame, start_year=2014, end_year=2024) -> DataFrame:
    return paired_games(rolling_form(game_log_load(team_games, start_year, end_year)))


def opponent_rolling_form(paired: DataFrame) -> DataFrame:
    """Two rows per paired game (home then away side) with a real win flag
    against the opponent and the share of wins over the team's previous 10."""
    home = paired.select("gid", F.col("homeTeam").alias("team"), F.lit(True).alias("is_home"),
                         "date", "yearID",
                         (F.col("homeScore") > F.col("awayScore")).cast("int").alias("won"))
    away = paired.select("gid", F.col("awayTeam").alias("team"), F.lit(False).alias("is_home"),
                         "date", "yearID",
                         (F.col("awayScore") > F.col("homeScore")).cast("int").alias("won"))
    rows = home.unionByName(away)
    order = [F.col("date"), F.col("gid"), F.col("is_home").desc(), F.col("won")]
    return sequence_stats(rows, ["team"], order, F.col("yearID"),
                          trailing=[("won", 10, "roll_winpct_10")])


def weather_latest(game_info: DataFrame) -> DataFrame:
    """Latest revision per game id, wind text read as a number where it is
    one. Revisions are reduced with a map-side combined max, not a sort."""
    x = game_info.select("gid", "loaded_at", "temp", plain_number("wind").alias("wind"),
                         "humidity", "windspeed")
    return latest_per_key(x, ["gid"], ["loaded_at"], ["loaded_at", *WEATHER])


def game_weather(paired: DataFrame, weather: DataFrame) -> DataFrame:
    """Paired games with their latest weather; a missing value becomes the
    mean of that column over all paired rows (a column null everywhere stays
    null). The means are one small aggregate read back as literals."""
    g = stored(paired.join(weather.drop("loaded_at"), "gid", "left"), "games_with_weather")
    means = g.agg(*[F.avg(c).alias(c) for c in WEATHER]).first()
    fill = [F.coalesce(F.col(c), F.lit(means[c]).cast("double")).alias(c) for c in WEATHER]
    return g.select(*PAIRED_COLUMNS, *fill)


def with_label(games: DataFrame) -> DataFrame:
    return games.withColumn("home_win", (F.col("homeScore") > F.col("awayScore")).cast("int"))


def head_to_head(paired: DataFrame) -> DataFrame:
    return paired.groupBy("homeTeam", "awayTeam").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum((F.col("homeScore") > F.col("awayScore")).cast("long")).alias("home_wins"),
        F.avg("homeScore").alias("avg_home_score"), F.avg("awayScore").alias("avg_away_score")
    ).select("homeTeam", "awayTeam", "games", "home_wins",
             (F.col("home_wins") / F.col("games")).alias("home_win_rate"),
             "avg_home_score", "avg_away_score")


def team_season_results(paired: DataFrame) -> DataFrame:
    sides = (paired.select(F.col("homeTeam").alias("team"), "yearID",
                           F.col("homeScore").alias("rf"), F.col("awayScore").alias("ra"))
             .unionByName(paired.select(F.col("awayTeam").alias("team"), "yearID",
                                        F.col("awayScore").alias("rf"),
                                        F.col("homeScore").alias("ra"))))
    return sides.groupBy("team", "yearID").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum((F.col("rf") > F.col("ra")).cast("long")).alias("wins"),
        F.sum((F.col("rf") < F.col("ra")).cast("long")).alias("losses"),
        F.sum((F.col("rf") == F.col("ra")).cast("long")).alias("ties"),
        F.sum("rf").alias("runs_for"), F.sum("ra").alias("runs_against"))


def pick_backtest(paired: DataFrame) -> DataFrame:
    """Pick the home side when its recent form is at least the visitor's;
    +1 for a right pick, -1 otherwise, with a running total per season in
    date order. Chunks are game days, so a season is never one task."""
    x = paired.select(
        "gid", "yearID", "date",
        (F.col("home_roll_winpct_10") >= F.col("away_roll_winpct_10")).cast("int").alias("pick"),
        (F.col("homeScore") > F.col("awayScore")).cast("int").alias("home_win"))
    x = x.withColumn("reward", F.when(F.col("pick") == F.col("home_win"), 1).otherwise(-1))
    x = sequence_stats(x, ["yearID"], [F.col("date"), F.col("gid"), F.col("reward"),
                                        F.col("pick")],
                       F.col("date"), sums={"reward": "running_total"})
    return x.withColumn("running_total", F.col("running_total").cast("long"))


def game_log_quality(team_games: DataFrame) -> DataFrame:
    """Per season file: rows, exact replays, corrections, bad dates, bad
    sides, null runs, unpaired game ids and rows filed in another season.

    Whole rows are dealt out before their copies are dropped, so that no task
    holds the distinct rows of a large file."""
    cols = [f.name for f in TEAM_GAMES.fields]
    tg = team_games.select(*cols)
    date = gid_date("gid")
    base = tg.groupBy("source_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(date.isNull().cast("long")).alias("bad_date_rows"),
        F.sum((~F.coalesce(F.col("vishome").isin("h", "v"), F.lit(False))).cast("long"))
        .alias("bad_side_rows"),
        F.sum(F.col("b_r").isNull().cast("long")).alias("null_runs_rows"),
        F.sum(F.coalesce(F.col("source_year") != F.year(date), F.lit(False)).cast("long"))
        .alias("late_rows"))
    has = lambda side: F.max(F.coalesce(F.col("vishome") == side, F.lit(False)))
    keys = tg.repartition(*cols).distinct().groupBy("source_year", "gid", "team").agg(
        F.count(F.lit(1)).alias("_distinct"), has("h").alias("_h"), has("v").alias("_v"))
    games = keys.groupBy("source_year", "gid").agg(
        F.sum("_distinct").alias("_distinct"), F.count(F.lit(1)).alias("_keys"),
        F.max("_h").alias("_h"), F.max("_v").alias("_v"))
    game = Window.partitionBy("gid")  # a row for each file that has the game
    unpaired = date.isNotNull() & ~(F.max("_h").over(game) & F.max("_v").over(game))
    found = games.withColumn("_unpaired", unpaired).groupBy("source_year").agg(
        F.sum("_distinct").alias("_distinct"), F.sum("_keys").alias("_keys"),
        F.sum(F.col("_unpaired").cast("long")).alias("unpaired_gids"))
    return base.join(found, "source_year").select(
        "source_year", "rows", (F.col("rows") - F.col("_distinct")).alias("replay_rows"),
        (F.col("_distinct") - F.col("_keys")).alias("correction_rows"), "bad_date_rows",
        "bad_side_rows", "null_runs_rows", "unpaired_gids", "late_rows")


# Jobs -------------------------------------------------------------------------

def game_log_load_job(spark: SparkSession, data_dir: str, start_year: int = 2014,
                      end_year: int = 2024, out_dir: str | None = None) -> DataFrame:
    """Load, check and write the log partitioned by season; returns the
    written table."""
    loaded = game_log_load(Tables(spark, data_dir).team_games, start_year, end_year)
    path = f"{out_dir or output_dir(spark, 'game_log', data_dir)}/team_games"
    write_game_log(loaded, path)
    schema = loaded.schema
    return spark.read.schema(schema).parquet(path).select(*loaded.columns)


def _loaded(spark, data_dir):
    return game_log_load(Tables(spark, data_dir).team_games)


def rolling_form_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_form(_loaded(spark, data_dir))


def paired_games_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return paired_games(rolling_form(_loaded(spark, data_dir)))


def opponent_rolling_form_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return opponent_rolling_form(paired_games_job(spark, data_dir))


def weather_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_latest(Tables(spark, data_dir).or_empty("game_info"))


def game_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return game_weather(paired_games_job(spark, data_dir), weather_latest(t.or_empty("game_info")))


def head_to_head_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return head_to_head(paired_games_job(spark, data_dir))


def team_season_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_season_results(paired_games_job(spark, data_dir))


def pick_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pick_backtest(paired_games_job(spark, data_dir))


def game_log_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_log_quality(Tables(spark, data_dir).team_games)


# Reference SQL (DuckDB) ----------------------------------------------------------

_GID_DATE = ("CASE WHEN regexp_matches(substr(gid, 4, 8), '^[0-9]{8}$') "
             "THEN try_strptime(substr(gid, 4, 8), '%Y%m%d')::DATE END")

ROLLING_FORM_SQL = f"""
WITH r AS (SELECT *, {_GID_DATE} AS date FROM team_games
           WHERE source_year BETWEEN 2014 AND 2024),
v AS (SELECT *, coalesce(b_r, 0) AS runs FROM r WHERE date IS NOT NULL),
w AS (SELECT *,
        lag(b_r) OVER (PARTITION BY team ORDER BY date, gid, loaded_at, b_r NULLS FIRST,
                       vishome NULLS FIRST) AS prev_r,
        row_number() OVER (PARTITION BY team ORDER BY date, gid, loaded_at, b_r NULLS FIRST,
                           vishome NULLS FIRST) AS rn,
        sum(runs) OVER (PARTITION BY team ORDER BY date, gid, loaded_at, b_r NULLS FIRST,
                        vishome NULLS FIRST ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS s5,
        sum(runs) OVER (PARTITION BY team ORDER BY date, gid, loaded_at, b_r NULLS FIRST,
                        vishome NULLS FIRST ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS s10
      FROM v),
f AS (SELECT *, CASE WHEN b_r IS NOT NULL AND b_r > coalesce(prev_r, 0) THEN 1 ELSE 0 END AS flag
      FROM w),
g AS (SELECT *, sum(flag) OVER (PARTITION BY team ORDER BY rn
                                ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS f10
      FROM f)
SELECT gid, team, vishome, date, b_r, loaded_at,
       CASE WHEN rn = 1 THEN 0.0 ELSE s5 / least(rn - 1, 5)::DOUBLE END AS roll_runs_5,
       CASE WHEN rn = 1 THEN 0.0 ELSE s10 / least(rn - 1, 10)::DOUBLE END AS roll_runs_10,
       CASE WHEN rn = 1 THEN 0.0 ELSE f10 / least(rn - 1, 10)::DOUBLE END AS roll_winpct_10
FROM g
"""

PAIRED_GAMES_SQL = f"""
WITH rf AS ({ROLLING_FORM_SQL}),
h AS (SELECT * FROM rf WHERE vishome = 'h'), a AS (SELECT * FROM rf WHERE vishome = 'v')
SELECT h.gid, h.date, year(h.date)::INTEGER AS yearID, h.team AS homeTeam, a.team AS awayTeam,
       coalesce(h.b_r, 0)::BIGINT AS homeScore, coalesce(a.b_r, 0)::BIGINT AS awayScore,
       h.roll_runs_5 AS home_roll_runs_5, h.roll_runs_10 AS home_roll_runs_10,
       h.roll_winpct_10 AS home_roll_winpct_10, a.roll_runs_5 AS away_roll_runs_5,
       a.roll_runs_10 AS away_roll_runs_10, a.roll_winpct_10 AS away_roll_winpct_10
FROM h JOIN a ON h.gid = a.gid
"""

WEATHER_LATEST_SQL = r"""
WITH x AS (SELECT gid, loaded_at, temp,
             CASE WHEN regexp_matches(regexp_replace(wind, '^\s+|\s+$', '', 'g'),
                                      '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                  THEN TRY_CAST(regexp_replace(wind, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS wind,
             humidity, windspeed FROM game_info),
r AS (SELECT *, row_number() OVER (PARTITION BY gid ORDER BY loaded_at DESC,
        temp DESC NULLS LAST, wind DESC NULLS LAST, humidity DESC NULLS LAST,
        windspeed DESC NULLS LAST) AS rn FROM x)
SELECT gid, loaded_at, temp, wind, humidity, windspeed FROM r WHERE rn = 1
"""

GAME_WEATHER_SQL = f"""
WITH p AS ({PAIRED_GAMES_SQL}), w AS ({WEATHER_LATEST_SQL}),
g AS (SELECT p.*, w.temp, w.wind, w.humidity, w.windspeed FROM p LEFT JOIN w USING (gid)),
m AS (SELECT avg(temp) mt, avg(wind) mw, avg(humidity) mh, avg(windspeed) ms FROM g)
SELECT gid, date, yearID, homeTeam, awayTeam, homeScore, awayScore, home_roll_runs_5,
       home_roll_runs_10, home_roll_winpct_10, away_roll_runs_5, away_roll_runs_10,
       away_roll_winpct_10, coalesce(temp, mt) AS temp, coalesce(wind, mw) AS wind,
       coalesce(humidity, mh) AS humidity, coalesce(windspeed, ms) AS windspeed
FROM g, m
"""

OPPONENT_ROLLING_FORM_SQL = f"""
WITH p AS ({PAIRED_GAMES_SQL}),
s AS (SELECT gid, homeTeam AS team, TRUE AS is_home, date, yearID,
             (homeScore > awayScore)::INTEGER AS won FROM p
      UNION ALL
      SELECT gid, awayTeam, FALSE, date, yearID, (awayScore > homeScore)::INTEGER FROM p),
w AS (SELECT *, row_number() OVER o AS rn,
             sum(won) OVER (o ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS s10
      FROM s WINDOW o AS (PARTITION BY team ORDER BY date, gid, is_home DESC, won))
SELECT gid, team, is_home, date, yearID, won,
       CASE WHEN rn = 1 THEN 0.0 ELSE s10 / least(rn - 1, 10)::DOUBLE END AS roll_winpct_10
FROM w
"""

HEAD_TO_HEAD_SQL = f"""
WITH p AS ({PAIRED_GAMES_SQL})
SELECT homeTeam, awayTeam, count(*)::BIGINT AS games,
       sum((homeScore > awayScore)::BIGINT)::BIGINT AS home_wins,
       sum((homeScore > awayScore)::BIGINT) / count(*)::DOUBLE AS home_win_rate,
       avg(homeScore) AS avg_home_score, avg(awayScore) AS avg_away_score
FROM p GROUP BY homeTeam, awayTeam
"""

TEAM_SEASON_RESULTS_SQL = f"""
WITH p AS ({PAIRED_GAMES_SQL}),
s AS (SELECT homeTeam AS team, yearID, homeScore AS rf, awayScore AS ra FROM p
      UNION ALL SELECT awayTeam, yearID, awayScore, homeScore FROM p)
SELECT team, yearID, count(*)::BIGINT AS games, sum((rf > ra)::BIGINT)::BIGINT AS wins,
       sum((rf < ra)::BIGINT)::BIGINT AS losses, sum((rf = ra)::BIGINT)::BIGINT AS ties,
       sum(rf)::BIGINT AS runs_for, sum(ra)::BIGINT AS runs_against
FROM s GROUP BY team, yearID
"""

PICK_BACKTEST_SQL = f"""
WITH p AS ({PAIRED_GAMES_SQL}),
x AS (SELECT gid, yearID, date,
             (home_roll_winpct_10 >= away_roll_winpct_10)::INTEGER AS pick,
             (homeScore > awayScore)::INTEGER AS home_win FROM p),
y AS (SELECT *, CASE WHEN pick = home_win THEN 1 ELSE -1 END AS reward FROM x)
SELECT gid, yearID, date, pick, home_win, reward,
       (sum(reward) OVER (PARTITION BY yearID ORDER BY date, gid, reward, pick
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT
         AS running_total
FROM y
"""

GAME_LOG_QUALITY_SQL = f"""
WITH t AS (SELECT gid, team, vishome, opp, site, gametype, b_pa, b_ab, b_r, b_h, b_d, b_t, b_hr,
                  b_rbi, b_w, b_k, b_lob, d_e, source_year, loaded_at, notes,
                  {_GID_DATE} AS d FROM team_games),
b AS (SELECT source_year, count(*) AS rows, sum((d IS NULL)::BIGINT) AS bad_date_rows,
             sum((NOT coalesce(vishome IN ('h', 'v'), FALSE))::BIGINT) AS bad_side_rows,
             sum((b_r IS NULL)::BIGINT) AS null_runs_rows,
             sum(coalesce(source_year <> year(d), FALSE)::BIGINT) AS late_rows
      FROM t GROUP BY source_year),
dr AS (SELECT source_year, count(*) AS nd FROM (SELECT DISTINCT * EXCLUDE (d) FROM t)
       GROUP BY source_year),
k AS (SELECT source_year, count(*) AS nk FROM (SELECT DISTINCT source_year, gid, team FROM t)
      GROUP BY source_year),
s AS (SELECT gid FROM t WHERE d IS NOT NULL GROUP BY gid
      HAVING NOT (bool_or(vishome = 'h') IS TRUE AND bool_or(vishome = 'v') IS TRUE)),
u AS (SELECT source_year, count(*) AS unpaired_gids
      FROM (SELECT DISTINCT source_year, gid FROM t) JOIN s USING (gid) GROUP BY source_year)
SELECT source_year, rows::BIGINT AS rows, (rows - nd)::BIGINT AS replay_rows,
       (nd - nk)::BIGINT AS correction_rows, bad_date_rows::BIGINT AS bad_date_rows,
       bad_side_rows::BIGINT AS bad_side_rows, null_runs_rows::BIGINT AS null_runs_rows,
       coalesce(unpaired_gids, 0)::BIGINT AS unpaired_gids, late_rows::BIGINT AS late_rows
FROM b JOIN dr USING (source_year) JOIN k USING (source_year) LEFT JOIN u USING (source_year)
"""

GAME_LOG_LOAD_SQL = """
SELECT gid, team, vishome, opp, site, gametype, b_pa, b_ab, b_r, b_h, b_d, b_t, b_hr, b_rbi,
       b_w, b_k, b_lob, d_e, source_year, loaded_at, notes, source_year AS yearID
FROM team_games WHERE source_year BETWEEN 2014 AND 2024
"""
