"""Writers. Every write replaces an earlier version of its target."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ballpark.session import new_run_dir


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> str:
    """Write ``df`` to ``path``, overwriting. Partitioned writes replace only
    the partitions present in ``df`` (dynamic overwrite)."""
    w = df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    w.save(path)
    return path


def write_csv(df: DataFrame, path: str, order_by: list | None = None) -> str:
    """Headed CSV output (the interchange format of the saved reports),
    overwriting. With ``order_by`` the rows are range-partitioned and sorted,
    so the part files read in name order hold the rows in that order."""
    if order_by:
        df = df.orderBy(*order_by)
    (df.write.mode("overwrite").option("header", "true")
       .option("emptyValue", "").csv(path))
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared folder and read back, so that later steps
    neither repeat its work nor hold it in memory."""
    path = write_table(df, new_run_dir(df.sparkSession, name))
    return df.sparkSession.read.schema(df.schema).parquet(path)
