"""Typed loading of the season tables with a quarantine, and the keyed
upsert that keeps the current game-side table.

The upsert keeps one row per (gid, team): the row with the latest arrival.
The choice among rows tied on the latest arrival is a fixed rule (the largest
remaining values), so merging batches in any order, or merging a batch twice,
gives the same table. The table is kept by the year of the game: a merge writes
new files for the years that its batch touches and then commits them all with one
file that names their versions. A merge stopped before that leaves no trace that
readers see, and running it again replaces the partial version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballpark.operators import latest_per_key
from ballpark.session import new_run_dir, output_dir
from ballpark.sources import read_optional, read_typed, table_path, write_table
from ballpark.sources.schemas import SCHEMAS, TEAM_GAMES

_COMMIT_SCHEMA = T.StructType([T.StructField("version", T.IntegerType()), T.StructField("game_year", T.StringType())])

SEASON_TABLES = ["people", "batting", "pitching", "fielding", "appearances"]
STINT_TABLES = {"batting", "pitching", "fielding", "appearances"}
UPSERT_KEYS = ["gid", "team"]
UPSERT_COLUMNS = ["gid", "team", "vishome", "opp", "b_r", "source_year", "loaded_at"]


def quarantine_flag(name: str) -> F.Column:
    bad = F.col("playerID").isNull() | (F.col("playerID") == "")
    if name in STINT_TABLES:
        bad = bad | F.col("yearID").isNull() | F.col("teamID").isNull()
    return bad


def season_tables_load(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Read each season table with its declared types (bound by name), write
    the rows with keys to ``out_dir/<table>`` and the others to
    ``out_dir/quarantine/<table>``; returns per-table counts. A missing
    appearances table is skipped."""
    rows = []
    for name in SEASON_TABLES:
        path = table_path(data_dir, name)
        if name == "appearances":
            df = read_optional(spark, path, SCHEMAS[name])
            if df is None:
                continue
        else:
            df = read_typed(spark, path, SCHEMAS[name])
        flagged = df.withColumn("_bad", quarantine_flag(name))
        c = flagged.agg(F.count(F.lit(1)).alias("n"),
                        F.coalesce(F.sum(F.col("_bad").cast("long")), F.lit(0)).alias("q")).first()
        write_table(flagged.filter(~F.col("_bad")).drop("_bad"), f"{out_dir}/{name}")
        write_table(flagged.filter(F.col("_bad")).drop("_bad"), f"{out_dir}/quarantine/{name}")
        rows.append((name, int(c["n"]), int(c["n"] - c["q"]), int(c["q"])))
    return spark.createDataFrame(rows, "table_name string, rows_read long, rows_written long, "
                                       "rows_quarantined long")


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The merged state: per (gid, team) the row with the latest loaded_at."""
    b = batch.select(*UPSERT_COLUMNS)
    both = b if current is None else current.select(*UPSERT_COLUMNS).unionByName(b)
    rest = [c for c in UPSERT_COLUMNS if c not in UPSERT_KEYS]
    out = latest_per_key(both, UPSERT_KEYS, ["loaded_at"], rest)
    return out.select(*UPSERT_COLUMNS)


def current_versions(spark: SparkSession, root: str) -> dict[str, int]:
    """The committed version of each game year."""
    log = read_optional(spark, f"{root}/_commits", _COMMIT_SCHEMA, "parquet")
    return {} if log is None else {row[0]: row[1] for row in log.groupBy("game_year").agg(F.max("version")).collect()}


def read_current(spark: SparkSession, root: str, years: set[str] | None = None) -> DataFrame | None:
    """The table at ``root``, or only some of its game years; None if there are none."""
    paths = [f"{root}/v{version:06d}/game_year={year}" for year, version in sorted(current_versions(spark, root).items())
             if years is None or year in years]
    schema = T.StructType([TEAM_GAMES[c] for c in UPSERT_COLUMNS])
    return spark.read.schema(schema).parquet(*paths) if paths else None


def upsert(spark: SparkSession, root: str, batch: DataFrame) -> list[str]:
    """Merge ``batch`` into the table at ``root``; returns the game years it has rewritten."""
    year = F.coalesce(F.regexp_extract("gid", r"^.{3}([0-9]{4})", 1), F.lit(""))
    year = F.when(year == "", "none").otherwise(year)
    years = {row[0] for row in batch.select(year).distinct().collect()}
    if not years:
        return []
    version = max(current_versions(spark, root).values(), default=-1) + 1
    merged = merge_latest(read_current(spark, root, years), batch).withColumn("game_year", year)
    merged.write.mode("overwrite").partitionBy("game_year").parquet(f"{root}/v{version:06d}")
    (spark.createDataFrame([(version, name) for name in sorted(years)], _COMMIT_SCHEMA).coalesce(1)
     .write.mode("append").parquet(f"{root}/_commits"))
    return sorted(years)


# Jobs -------------------------------------------------------------------------

def season_tables_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return season_tables_load(spark, data_dir, output_dir(spark, "season_tables", data_dir))


def game_log_upsert_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge the log season file by season file, in arrival order of the
    files, into the current table at ``root`` (by default a new one) and return
    its final state."""
    from ballpark.sources import Tables
    root = root or new_run_dir(spark, "game_log_current")
    log = Tables(spark, data_dir).team_games
    years = sorted(r[0] for r in log.select("source_year").distinct().collect())
    for y in years:
        upsert(spark, root, log.filter(F.col("source_year") == y))
    return read_current(spark, root).select(*UPSERT_COLUMNS)


SEASON_TABLES_LOAD_SQL = """
SELECT 'people' AS table_name, count(*)::BIGINT AS rows_read,
       count(*) FILTER (WHERE playerID IS NOT NULL AND playerID <> '')::BIGINT AS rows_written,
       count(*) FILTER (WHERE playerID IS NULL OR playerID = '')::BIGINT AS rows_quarantined
FROM people
UNION ALL
SELECT t, count(*)::BIGINT,
       count(*) FILTER (WHERE NOT bad)::BIGINT, count(*) FILTER (WHERE bad)::BIGINT
FROM (SELECT 'batting' AS t, (playerID IS NULL OR playerID = '' OR yearID IS NULL
                             OR teamID IS NULL) AS bad FROM batting
      UNION ALL SELECT 'pitching', (playerID IS NULL OR playerID = '' OR yearID IS NULL
                                   OR teamID IS NULL) FROM pitching
      UNION ALL SELECT 'fielding', (playerID IS NULL OR playerID = '' OR yearID IS NULL
                                   OR teamID IS NULL) FROM fielding
      UNION ALL SELECT 'appearances', (playerID IS NULL OR playerID = '' OR yearID IS NULL
                                      OR teamID IS NULL) FROM appearances)
GROUP BY t
"""

GAME_LOG_UPSERT_SQL = """
SELECT gid, team, vishome, opp, b_r, source_year, loaded_at FROM team_games
QUALIFY row_number() OVER (PARTITION BY gid, team ORDER BY loaded_at DESC,
        vishome DESC NULLS LAST, opp DESC NULLS LAST, b_r DESC NULLS LAST,
        source_year DESC NULLS LAST) = 1
"""
