"""Import of season files: headed text in one folder, with a file a year for the game logs.

``People.csv``, ``Batting.csv`` and the others hold one table each; ``2014teamstats.csv`` and
``2014gameinfo.csv`` hold one year of the game log and of the game conditions. Names match in any
case, and each may be a folder of part files. Columns are bound by each file's own header, so order
and presence may differ from year to year, and some columns have alternative names.
"""

from __future__ import annotations

import logging
import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballpark.sources.readers import table_path
from ballpark.sources.schemas import SCHEMAS
from ballpark.sources.sinks import write_table

log = logging.getLogger(__name__)

#: File names by table; those with a year hold one season each.
FILE_NAMES = {name: rf"{name}\.csv" for name in SCHEMAS} | {
    "team_games": r"(?P<year>\d{4})teamstats\.csv", "game_info": r"(?P<year>\d{4})gameinfo\.csv",
    "roster": r"(roster|\d{4}allplayers)\.csv", "schedule": r"(\d{4})?schedule\.csv"}
#: Further names of a column, used in this order where a file lacks the first.
OTHER_NAMES = {"batting": {"doubles": ["2B"], "triples": ["3B"]}, "pitching": {"IPouts": ["IPOuts"]},
               "appearances": {"G_all": ["G_batting", "G"]}}
OPTIONAL = {"appearances", "game_info", "teams", "roster", "schedule"}


class NoGameLogFileError(FileNotFoundError):
    """The folder has no file of the game log."""


def season_files(spark: SparkSession, folder: str) -> dict[str, dict[int | None, str]]:
    """The paths of each table's files by year (None for tables of one file)."""
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
              .select(F.regexp_extract("path", r"(?i)^(.*?/[^/]+\.csv)(/|$)", 1).alias("path")).distinct().collect())
    found = {}
    for path in sorted(row.path for row in listed if row.path):
        for table, name in FILE_NAMES.items():
            if match := re.fullmatch(name, path.rsplit("/", 1)[1], re.IGNORECASE):
                year = match.groupdict().get("year")
                found.setdefault(table, {})[int(year) if year else None] = path
    return found


def _typed(value: Column, kind: T.DataType) -> Column:
    """Text as a value of ``kind``; empty text is null, and 3.0 is a whole number too."""
    value = F.when(value != "", value)
    if isinstance(kind, (T.IntegerType, T.LongType)):
        number = value.try_cast("double")
        return F.coalesce(value.try_cast(kind), F.when(number == F.floor(number), number).try_cast(kind))
    return value if isinstance(kind, T.StringType) else value.try_cast(kind)


def read_text_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One file with the columns and types of ``table``, bound by its header. Quoted values may hold
    commas, quotes (doubled) and line breaks."""
    raw = spark.read.csv(path, header=True, multiLine=True, escape='"', inferSchema=False)
    columns, out = {c.strip().lower(): c for c in raw.columns}, []
    for field in SCHEMAS[table].fields:
        names = [field.name, *OTHER_NAMES.get(table, {}).get(field.name, [])]
        source = next((columns[name.lower()] for name in names if name.lower() in columns), None)
        value = F.lit(None).cast(field.dataType) if source is None else _typed(F.col(f"`{source}`"), field.dataType)
        out.append(value.alias(field.name))
    return raw.select(*out)


def import_season_files(spark: SparkSession, folder: str, out_dir: str, start_year: int = 2014,
                        end_year: int = 2024) -> dict[str, DataFrame]:
    """Read all season files of ``folder`` and write the typed tables that the jobs read,
    ``out_dir/<table>.parquet``, replacing earlier versions. Returns the written tables.

    Warns for each season from ``start_year`` to ``end_year`` without a game log file, fails if there is
    none at all or a player table is missing, and does without the other tables."""
    files = season_files(spark, folder)
    if not files.get("team_games"):
        raise NoGameLogFileError(f"no game log file in {folder}")
    for table in ("team_games", "game_info"):
        for year in range(start_year, end_year + 1):
            if year not in files.get(table, {}):
                log.warning("%s: no file for season %s", table, year)
    written = {}
    for table in SCHEMAS:
        if table not in files:
            if table not in OPTIONAL:
                raise FileNotFoundError(f"no file for {table} in {folder}")
            log.warning("%s: no file", table)
            continue
        parts = [read_text_table(spark, path, table) for path in files[table].values()]
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        path = write_table(rows, table_path(out_dir, table))
        written[table] = spark.read.schema(SCHEMAS[table]).parquet(path)
    return written


def column_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """For each column its table's rows, the values present (empty text and NaN are missing), and the
    sum of numbers or of text lengths, null for other types and where nothing is present."""
    out = None
    for name, table in tables.items():
        rows = []
        for field in table.schema.fields:
            value, kind = F.col(f"`{field.name}`"), field.dataType
            if isinstance(kind, T.StringType):
                value, size = F.when(value != "", value), F.char_length(value)
            elif isinstance(kind, T.NumericType):
                value = size = F.when(~F.isnan(value.cast("double")), value)
            else:
                size = F.lit(None).cast("double")
            rows.append(F.struct(F.lit(field.name).alias("column_name"), F.count("*").alias("rows"),
                                 F.count(value).alias("filled"),
                                 F.sum(F.when(value.isNotNull(), size)).cast("double").alias("total")))
        totals = table.agg(F.array(*rows).alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns"))
        out = totals if out is None else out.unionByName(totals)
    return out
