"""Structured Streaming ingestion of the game log.

* ``dedupe_stream``: append each distinct log row once. Every micro-batch is
  de-duplicated, checked against the rows of the same game dates already in the
  target and written into the target partition of its batch id. A replayed
  batch overwrites its own partition, so a restart after a stop neither loses
  nor repeats rows.
* ``daily_runs_stream``: runs per team and game day, counting only rows that
  arrive within three days of the game. Each batch adds its counted rows to a
  table by game month, and then settles the days that are due: those whose
  deadline has passed since the batch before, and earlier ones that got more
  rows. Readers see the last settled version of each day, so that files may come
  in any order and number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballpark.functions import gid_date
from ballpark.operators import latest_per_key
from ballpark.session import new_run_dir
from ballpark.sources import read_optional, write_table
from ballpark.sources.schemas import TEAM_GAMES

DEDUPE_COLUMNS = ["gid", "team", "vishome", "opp", "site", "gametype", "b_r", "source_year",
                  "loaded_at", "notes"]


def log_stream(spark: SparkSession, folder: str, pattern: str = "team_games*.parquet",
               max_files: int | None = None) -> DataFrame:
    """The game log as a file stream with its declared schema: files, or folders of part files, in
    ``folder`` whose names match ``pattern``, picked up as they appear."""
    r = spark.readStream.schema(TEAM_GAMES).format("parquet")
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.load(f"{folder}/{pattern}")


def _row_hash(cols):
    return F.xxhash64(*[F.col(c) for c in cols])


def _dedupe_batch(target: str, cols: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.select(*cols).distinct().withColumn("_row", _row_hash(cols)).withColumn(
            "month", F.concat(F.lit("m"), F.coalesce(F.regexp_extract("gid", r"^.{3}(\d{6})", 1), F.lit(""))))
        try:
            existing = spark.read.parquet(target).filter(F.col("batch_id") != batch_id)
        except Exception as e:
            if "PATH_NOT_FOUND" not in str(e) and "Path does not exist" not in str(e):
                raise
            existing = None
        if existing is not None:
            # Copies share their game id, so only the months of the batch's games are read.
            months = [row[0] for row in fresh.select("month").distinct().collect()]
            seen = existing.where(F.col("month").isin(months)).select("_row", *cols)
            same = F.lit(True)
            for c in cols:
                same = same & fresh[c].eqNullSafe(seen[c])
            fresh = fresh.join(seen, (fresh["_row"] == seen["_row"]) & same, "left_anti")
        (fresh.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("month", "batch_id").parquet(target))
    return write


def dedupe_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                  max_files: int | None = None) -> DataFrame:
    """Run the replay-free append over everything available, then return the
    target table (every distinct row once, all columns unchanged)."""
    cols = [f.name for f in TEAM_GAMES.fields]
    q = (log_stream(spark, source, max_files=max_files).writeStream
         .foreachBatch(_dedupe_batch(target, cols))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(target).select(*DEDUPE_COLUMNS)


SIDES = "team string, game_date date, gid string, loaded_at timestamp, b_r long, month string, batch_id long"
DAYS = "team string, game_date date, sides long, runs long, batch_id long"
#: Days after a game until which its rows count.
COUNTED_DAYS = 4


def counted_rows(stream: DataFrame) -> DataFrame:
    """Rows with a valid game date that arrived before the day's deadline:
    00:00 UTC four days after the game."""
    x = stream.withColumn("game_date", gid_date("gid")).filter(F.col("game_date").isNotNull())
    deadline = (F.unix_date("game_date").cast("long") + COUNTED_DAYS) * 86400
    return x.filter(F.unix_micros("loaded_at") < deadline * 1_000_000)


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, without rows if nothing is written yet."""
    found = read_optional(spark, path, T.StructType.fromDDL(schema))
    return spark.createDataFrame([], schema) if found is None else found


def _latest_sides(rows: DataFrame) -> DataFrame:
    """Of each game side the row that arrived last."""
    return latest_per_key(rows, ["team", "game_date", "gid"], ["loaded_at"], ["loaded_at", "b_r"])


def _daily_runs(sides: DataFrame) -> DataFrame:
    return _latest_sides(sides).groupBy("team", "game_date").agg(
        F.count("*").alias("sides"), F.coalesce(F.sum("b_r"), F.lit(0)).alias("runs"))


def _settle_batch(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        label = F.lit(batch_id).cast("long").alias("batch_id")
        clocks = _table(spark, f"{target}/clock", "clock timestamp, batch_id long")
        before = clocks.where(F.col("batch_id") < batch_id).agg(F.max("clock")).first()[0]
        clock = max((c for c in (before, batch.agg(F.max("loaded_at")).first()[0]) if c), default=None)
        new = counted_rows(batch).select("team", "game_date", "gid", "loaded_at", "b_r")
        write_table(_latest_sides(new).select("*", F.date_format("game_date", "yyyy-MM").alias("month"), label),
                    f"{target}/sides", ["month", "batch_id"])
        sides = _table(spark, f"{target}/sides", SIDES).where(F.col("batch_id") <= batch_id)
        due = lambda at: F.date_add("game_date", COUNTED_DAYS).cast("timestamp") <= F.lit(at)
        own = sides.where(F.col("batch_id") == batch_id).select("game_date").distinct()
        days = own.where(due(clock))
        if before:  # only months around the deadlines that have passed since are read
            month = lambda at: F.date_format(F.date_sub(F.lit(at), COUNTED_DAYS + 1), "yyyy-MM")
            passed = sides.where(F.col("month").between(month(before), month(clock + dt.timedelta(days=1))))
            days = days.union(passed.where(due(clock) & ~due(before)).select("game_date")).distinct()
        months = [row[0] for row in days.select(F.date_format("game_date", "yyyy-MM")).distinct().collect()]
        settled = _daily_runs(sides.where(F.col("month").isin(months)).join(days, "game_date", "left_semi"))
        write_table(settled.select("*", label), f"{target}/days", ["batch_id"])
        write_table(spark.createDataFrame([(clock, batch_id)], "clock timestamp, batch_id long"),
                    f"{target}/clock", ["batch_id"])
    return write


def settled_days(spark: SparkSession, target: str) -> DataFrame:
    """The days whose deadline has passed, each as last settled."""
    return latest_per_key(_table(spark, f"{target}/days", DAYS), ["team", "game_date"], ["batch_id"],
                          ["sides", "runs"])


def daily_runs_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                      max_files: int | None = None) -> DataFrame:
    """Take in all log files that no earlier run with this ``checkpoint`` has seen, and return the runs of
    all days: those settled, and the others as they stand at the end of the log."""
    query = (log_stream(spark, source, max_files=max_files).writeStream.foreachBatch(_settle_batch(target))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    settled = settled_days(spark, target)
    open_sides = _table(spark, f"{target}/sides", SIDES).join(settled, ["team", "game_date"], "left_anti")
    return settled.unionByName(_daily_runs(open_sides))


# Jobs -------------------------------------------------------------------------

def dedupe_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "game_log_dedupe")
    return dedupe_stream(spark, data_dir, f"{run}/table", f"{run}/checkpoint")


def daily_runs_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "daily_team_runs")
    return daily_runs_stream(spark, data_dir, f"{run}/table", f"{run}/checkpoint")


# Reference SQL (DuckDB) ----------------------------------------------------------

GAME_LOG_DEDUPE_SQL = """
SELECT gid, team, vishome, opp, site, gametype, b_r, source_year, loaded_at, notes
FROM (SELECT DISTINCT * FROM team_games)
"""

DAILY_TEAM_RUNS_SQL = """
WITH r AS (SELECT *, CASE WHEN regexp_matches(substr(gid, 4, 8), '^[0-9]{8}$')
                          THEN try_strptime(substr(gid, 4, 8), '%Y%m%d')::DATE END AS game_date
           FROM team_games),
k AS (SELECT * FROM r WHERE game_date IS NOT NULL
        AND epoch_us(loaded_at) < (epoch(game_date::TIMESTAMP)::BIGINT + 4 * 86400) * 1000000),
l AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY gid, team
        ORDER BY loaded_at DESC, b_r DESC NULLS LAST) = 1)
SELECT team, game_date, count(*)::BIGINT AS sides, coalesce(sum(b_r), 0)::BIGINT AS runs
FROM l GROUP BY team, game_date
"""
