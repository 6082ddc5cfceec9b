"""Hard negatives: for an anchor and a positive, rows of other labels that score nearly as high.

Scores are exact inner products of whole numbers, taken from tables instead of products. For
each group of eight dimensions an anchor gets a table of the 256 sums that its components can
form. The candidates' components are split into bits; the bits of one place and group make a
byte, which picks a sum from the table, and the sums are shifted by their place and added.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block of candidates and of a block of anchors.
CANDIDATES, ANCHORS = 4096, 2048
POSITIVES = "anchor_id long, anchor_label int, positive_id long, positive_score long"
NEGATIVES = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """For each bit of the components, lowest first and the sign last, and each eight dimensions,
    a byte for each row: an array of places x groups x rows."""
    places = int(max(rows.max(initial=0), -1 - rows.min(initial=0))).bit_length() + 1
    filled = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.int64)
    filled[:, :rows.shape[1]] = rows
    return np.stack([np.packbits((filled >> place & 1).astype(bool), axis=1, bitorder="little").T
                     for place in range(places)])


def subset_sums(anchor: np.ndarray) -> np.ndarray:
    """For each eight dimensions the sums of all subsets of the anchor's components."""
    filled = np.zeros(-(-len(anchor) // 8) * 8, np.int64)
    filled[:len(anchor)] = anchor
    groups = filled.reshape(-1, 8)
    sums = np.zeros((len(groups), 1), np.int64)
    for dimension in range(8):
        sums = np.concatenate([sums, sums + groups[:, dimension, None]], axis=1)
    return sums


def scores(anchor: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of ``anchor`` with the rows of ``planes``, exact as long as they fit in 64 bits."""
    sums, total = subset_sums(anchor), np.zeros(planes.shape[2], np.int64)
    for place in reversed(range(len(planes))):  # the sign's place counts negative
        part = sums[0][planes[place, 0]]
        for group in range(1, len(sums)):
            part += sums[group][planes[place, group]]
        total = (total << 1) + part if place < len(planes) - 1 else -part
    return total


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = column.combine_chunks()
    values, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _first(found: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties by smaller id."""
    if len(found) > 8 * k:
        least = np.partition(found, len(found) - k)[len(found) - k]
        some = np.flatnonzero(found >= least)
        return some[np.lexsort((ids[some], -found[some]))][:k]
    return np.lexsort((ids, -found))[:k]


def _blocks(rows: DataFrame, anchors: DataFrame, cells: int, groups: int, search, schema: str) -> DataFrame:
    """``search`` (a table of candidates and one of anchors) for each pair of their ``cells`` and ``groups``."""
    def dealt(name: str, count: int) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(count))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<bigint>"))

    left = rows.select("*", dealt("vec_id", cells).alias("cell"), every(groups).alias("group"))
    right = anchors.select("*", every(cells).alias("cell"), dealt("anchor_id", groups).alias("group"))
    return left.groupBy("cell", "group").cogroup(right.groupBy("cell", "group")).applyInArrow(search, schema)


def _table(columns: list, schema: str) -> pa.Table:
    kinds = {"long": pa.int64(), "int": pa.int32()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.table([pa.array(np.concatenate(column) if column else [], kinds[kind])
                     for column, (_, kind) in zip(columns, fields, strict=True)], [name for name, _ in fields])


def hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """For each row of ``vectors`` (vec_id, label, vector of longs) that the condition ``anchors`` selects: its
    ``positives`` best other rows of the same label, and for each of these the ``negatives`` best rows
    of other labels that score from ``low`` to ``high`` percent of it. Columns: anchor_id, positive_id,
    rank from 1, negative_id, positive_score and negative_score.

    Every candidate is scored against every anchor, in blocks; those of the anchor's label first, as
    their scores set the bounds for the others. Higher scores come first, ties by smaller vec_id. Rows
    with a null id, label or vector take no part. Of rows that share a vec_id, that of the smallest label
    and vector counts. Missing components count as 0, and scores must fit in 64 bits."""
    rows = (vectors.where("vec_id is not null and label is not null and vector is not null")
            .select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("int").alias("label"), "vector").alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.vector"))
    count, asked_count, width = rows.agg(F.count("*"), F.count_if(F.expr(anchors)), F.max(F.size("vector"))).first()
    cells, groups, width = count // CANDIDATES + 1, asked_count // ANCHORS + 1, max(width or 0, 1)
    asked = rows.where(anchors).select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"),
                                       F.col("vector").alias("anchor"))

    def same_label(some: pa.Table, queries: pa.Table) -> pa.Table:
        out = [[], [], [], []]
        if not len(some) or not len(queries):
            return _table(out, POSITIVES)
        ids, labels, matrix = some["vec_id"].to_numpy(), some["label"].to_numpy(), _matrix(some["vector"], width)
        query_labels, query = queries["anchor_label"].to_numpy(), _matrix(queries["anchor"], width)
        query_ids = queries["anchor_id"].to_numpy()
        for label in np.unique(query_labels):
            members = np.flatnonzero(labels == label)
            if not len(members):
                continue
            planes, own = bit_planes(matrix[members]), ids[members]
            for i in np.flatnonzero(query_labels == label):
                found, others = scores(query[i], planes), np.flatnonzero(own != query_ids[i])
                best = others[_first(found[others], own[others], positives)]
                for column, values in zip(out, (np.full(len(best), query_ids[i]), np.full(len(best), label),
                                                own[best], found[best]), strict=True):
                    column.append(values)
        return _table(out, POSITIVES)

    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    nearest = (_blocks(rows, asked, cells, groups, same_label, POSITIVES)
               .withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
               .groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score")))
                                         .alias("positives")))
    asked = asked.join(nearest, "anchor_id").select(
        "anchor_id", "anchor_label", "anchor", F.col("positives.positive_id").alias("positive_ids"),
        F.col("positives.positive_score").alias("positive_scores"))

    def other_labels(some: pa.Table, queries: pa.Table) -> pa.Table:
        out = [[], [], [], [], []]
        if not len(some) or not len(queries):
            return _table(out, NEGATIVES)
        some = some.sort_by("vec_id")
        ids, labels, matrix = some["vec_id"].to_numpy(), some["label"].to_numpy(), _matrix(some["vector"], width)
        planes, query = bit_planes(matrix), _matrix(queries["anchor"], width)
        for i, (anchor_id, label, positive_ids, bars) in enumerate(zip(
                *(queries[name].to_pylist() for name in ("anchor_id", "anchor_label", "positive_ids",
                                                         "positive_scores")), strict=True)):
            found = scores(query[i], planes)
            others = np.flatnonzero(labels != label)
            others = others[np.argsort(-found[others], kind="stable")]
            falling = -found[others]
            for positive_id, bar in zip(positive_ids, bars, strict=True):
                start = np.searchsorted(falling, -(high * bar // 100), "left")
                end = np.searchsorted(falling, low * -bar // 100, "right")  # at least low percent, rounded up
                best = others[start:min(end, start + negatives)]
                for column, values in zip(out, (np.full(len(best), anchor_id), np.full(len(best), positive_id),
                                                np.full(len(best), bar), ids[best], found[best]), strict=True):
                    column.append(values)
        return _table(out, NEGATIVES)

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (_blocks(rows, asked, cells, groups, other_labels, NEGATIVES)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def whole_numbers(embedding: str | Column, scale: int) -> Column:
    """floor(scale * x) of each component as longs; null if the vector or any component is null,
    infinite or NaN."""
    vector = F.col(embedding) if isinstance(embedding, str) else embedding
    usable = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))
