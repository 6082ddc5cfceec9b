"""Mixing the sources of a corpus to target weights.

Every source gets a budget of words. Documents are taken in the order of a hash of
their ids and texts, so that a source's share is a threshold on that hash. Histograms of words
by source and hash digits find it: only the one bucket that the budget ends in is
looked at again, by its next digits, and no document is ever sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballpark.llm.row_keys import KEY, with_keys
from ballpark.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: The hash is read as so many digits of so many bits.
DIGITS, BITS = 5, 12


def source_targets(sizes: DataFrame, share: float = 1.5, weights: tuple[int, ...] = (3, 1, 2),
                   most: float = 2.0) -> DataFrame:
    """``sizes`` (source, source_size) with each source's target in words.

    Sources in code point order, null last, weigh ``weights`` over and over and share
    ``share`` of all words. No target is above ``most`` times its source's size: what
    is over goes to the others by weight. That is one level for all others, found by
    going through the sources in the order in which they reach their limits.
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding,
                                                      Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    nth = (F.row_number().over(by_name) - 1) % len(weights)
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (sizes
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), nth + 1))
            .withColumn("limit", F.col("source_size") * most)
            .withColumn("budget", F.sum("source_size").over(everything) * share)
            .withColumn("level", (F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                        / F.sum("weight").over(rest))
            .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"),
                                              F.struct(F.col("limit") / F.col("weight"), "level"))
                                       ).over(everything)["level"])
            .select("source", "source_size", F.coalesce(
                F.least("limit", F.col("level") * F.col("weight")), "limit").alias("target")))


def _digit(place: int) -> Column:
    return F.shiftright("point", BITS * (DIGITS - 1 - place)).bitwiseAND(2**BITS - 1)


def mixed(documents: DataFrame, share: float = 1.5, weights: tuple[int, ...] = (3, 1, 2),
          key: str = "doc_id") -> DataFrame:
    """How often the mix takes each document: doc_id, or the column ``key`` in its place,
    size, source_size, target and copies (0, 1 or 2).

    A source is taken whole as often as its target allows, and the rest of the target
    by hash. Repeated rows are taken alike. A document without words, or of a source
    without any, is taken as the others but adds nothing. Only ids and texts decide, so
    that another run takes the same, and documents without an id are taken one by one.
    """
    point = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - BITS * DIGITS)
    rows = stored(documents.select(
        key, "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        point.alias("point")), "sizes")
    first = rows.groupBy("source", _digit(0).alias("digit")).agg(F.sum("size").alias("words"))
    targets = source_targets(first.groupBy("source").agg(F.sum("words").alias("source_size")), share, weights)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = (targets.withColumn("whole", whole.cast("int"))
            .withColumn("open", F.col("target") - F.col("whole") * F.col("source_size")))

    # One row for each source and first digit says how much of the budget is left for
    # it. Joins on both spread a large source over all of its digits.
    upto = Window.partitionBy("source").orderBy("digit")
    left = F.col("open") - F.sum("words").over(upto) + F.col("words")
    first = (first.withColumnRenamed("source", "of").join(plan, F.col("of").eqNullSafe(F.col("source")))
             .drop("of").withColumn("left", left))
    border = first.where("left > 0 and left < words").select("source", F.col("digit").alias("prefix"), "left")
    ends = F.col("prefix")
    for place in range(1, DIGITS):
        prefix = F.shiftright("point", BITS * (DIGITS - place))
        inside = (rows.withColumnRenamed("source", "of")
                  .join(border, F.col("of").eqNullSafe(F.col("source")) & (prefix == F.col("prefix")))
                  .groupBy("source", "prefix", _digit(place).alias("digit"))
                  .agg(F.sum("size").alias("words"), F.first("left").alias("open")))
        border = (inside.withColumn("left", left)
                  .where("left > 0 and left <= words")
                  .select("source", (ends * 2**BITS + F.col("digit")).alias("prefix"), "left", "words"))
    # The last digits belong to one document; it is taken if that brings the sum nearer.
    border = border.select(F.col("source").alias("border_of"), (
        F.col("prefix") + (F.col("left") * 2 >= F.col("words")).cast("int")).alias("threshold"))

    plan = first.join(border, F.col("source").eqNullSafe(F.col("border_of")), "left").select(
        F.col("source").alias("of"), "digit", "source_size", "target", "whole", "left", "words", "threshold")
    extra = (F.when(F.col("left") <= 0, 0).when(F.col("left") >= F.col("words"), 1)
             .otherwise((F.col("point") < F.col("threshold")).cast("int")))
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("of")) & (_digit(0) == F.col("digit")))
            .select(key, "size", "source_size", "target",
                    (F.col("whole") + F.coalesce(extra, F.lit(0))).alias("copies")))


def repeated(documents: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken. Ids may be null or repeat."""
    rows = with_keys(documents)
    times = (mixed(rows, key=KEY).where("copies > 0")
             .select(KEY, F.explode(F.sequence(F.lit(1), "copies"))).select(KEY))
    return rows.join(times, KEY).select(*documents.columns)


def mixed_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents: doc_id, size, source_size and target in words, and
    taken, the document's words in the mix with repeats counted."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return mixed(documents).select("doc_id", "size", "source_size", "target",
                                   (F.col("size") * F.col("copies")).alias("taken"))
