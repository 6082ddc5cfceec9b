"""Column scaling: min-max within a group and global z-scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_minmax(df: DataFrame, group: list[str], cols: list[str], prefix: str = "mm_",
                 small_groups: bool = True) -> DataFrame:
    """Add ``prefix + c`` = (c - min) / (max - min) within each group, 0 when
    the group's max equals its min. Nulls and NaN count as 0 first.

    The minima and maxima are an aggregate (partially combined before the
    shuffle) joined back; with ``small_groups`` the statistics table, one row
    per group, is broadcast because the caller knows the groups are few
    (seasons), so a group never becomes one task the way a window would.
    """
    def clean(c):
        x = F.col(c).cast("double")
        return F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x)

    base = df.select("*", *[clean(c).alias(f"_x_{c}") for c in cols])
    stats = base.groupBy(*group).agg(
        *[F.min(f"_x_{c}").alias(f"_lo_{c}") for c in cols],
        *[F.max(f"_x_{c}").alias(f"_hi_{c}") for c in cols])
    joined = base.join(F.broadcast(stats) if small_groups else stats, group)
    out = []
    for c in cols:
        lo, hi, x = F.col(f"_lo_{c}"), F.col(f"_hi_{c}"), F.col(f"_x_{c}")
        out.append(F.when(hi > lo, (x - lo) / (hi - lo)).otherwise(F.lit(0.0))
                   .alias(prefix + c))
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], *out)


def population_stats(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column over all rows,
    computed in one distributed aggregate; only 2 numbers per column reach the
    driver."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{i}")
                   for i, c in enumerate(cols)]).first()
    return {c: (row[f"m_{i}"], row[f"s_{i}"]) for i, c in enumerate(cols)}


def apply_zscore(df: DataFrame, stats: dict[str, tuple[float, float]],
                 keep: list[str]) -> DataFrame:
    """z = (x - mean) / sd with the given statistics; sd 0 or null gives 0."""
    out = []
    for c, (m, s) in stats.items():
        if s is None or m is None or s == 0 or s != s:
            out.append(F.lit(0.0).alias(c))
        else:
            out.append(((F.col(c).cast("double") - F.lit(float(m))) / F.lit(float(s))).alias(c))
    return df.select(*keep, *out)


def zscore(df: DataFrame, cols: list[str], keep: list[str]) -> DataFrame:
    """Standardise ``cols`` over all rows with the population deviation."""
    return apply_zscore(df, population_stats(df, cols), keep)
