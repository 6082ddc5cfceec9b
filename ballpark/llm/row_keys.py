"""Keys that tell the rows of a table apart, as ids may be missing or repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballpark.llm.storage import stored

KEY = "row_key"


def keyed(documents: DataFrame) -> DataFrame:
    """``documents`` with a key for each row. Keys stay the same only once they are written."""
    return documents.withColumn(KEY, F.monotonically_increasing_id())


def with_keys(documents: DataFrame) -> DataFrame:
    """``documents`` as they are if they have keys, or else written with new ones."""
    return documents if KEY in documents.columns else stored(keyed(documents), "keyed")


def first_of_each(rows: DataFrame, groups: DataFrame, *order: Column) -> DataFrame:
    """``rows`` without all but the first of each group, by ``order`` and then by doc_id, null
    last. ``groups`` (the key and group) has every row. Keys decide only between rows of equal
    id and text, so that the choice doesn't depend on how the table is stored."""
    place = F.struct(*order, F.col("doc_id").isNull(), F.col("doc_id"), F.xxhash64("text"), F.col(KEY).alias(KEY))
    firsts = (rows.select(KEY, place.alias("place")).join(groups, KEY)
              .groupBy("group").agg(F.min("place").alias("first")).select(f"first.{KEY}"))
    return rows.join(firsts, KEY, "left_semi")
