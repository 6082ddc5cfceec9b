"""Latest row per key and top rows per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str],
                   cols: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the largest ``order`` values.

    Written as ``max(struct(order..., other columns...))`` per key, an
    aggregate that Spark combines map-side, so a key with many revisions
    costs one row per partition before the shuffle. The remaining columns in
    the struct make the choice among rows tied on ``order`` deterministic.
    """
    cols = cols or [c for c in df.columns if c not in keys]
    rest = [c for c in cols if c not in order]
    best = F.max(F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                          *[F.col(c).alias(f"r{i}") for i, c in enumerate(rest)]))
    agg = df.groupBy(*keys).agg(best.alias("_best"))
    sel = [F.col(k) for k in keys]
    for c in cols:
        if c in order:
            sel.append(F.col("_best")[f"o{order.index(c)}"].alias(c))
        else:
            sel.append(F.col("_best")[f"r{rest.index(c)}"].alias(c))
    return agg.select(*sel)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each map task ships at most k rows per group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .filter(F.col(rank_col) <= k))
