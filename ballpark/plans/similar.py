"""The players whose careers are most alike.

Each player is a point of three career scores. Space is cut into boxes that hold about as many
players each, and every player searches the boxes from the nearest on, until no box can hold a
nearer player than its k-th. Points that many players share are searched once: a point brings up to
k + 1 of its players, and its own players read the same list of neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballpark.plans.rankings import career_rankings
from ballpark.sources import Tables, stored

SCORES = ["career_BattingScore", "career_PitchingScore", "career_FieldingScore"]
#: Points of a box, and of the sample that sets the boxes' borders.
BOX_POINTS, SAMPLE_POINTS = 512, 100_000
#: Distances that a task holds at once.
HELD = 2**22


class Boxes:
    """A tree of borders: each level halves the sample of points along its widest score,
    or parts the highest value from the others if at least half of the points have it."""

    def __init__(self, points: np.ndarray, count: int):
        self.axis, self.border, self.low, self.high = [], [], [], []
        self.depth = max(0, (max(count, 1) - 1).bit_length())
        level = [(points, np.full(points.shape[1], -np.inf), np.full(points.shape[1], np.inf))]
        for _ in range(self.depth):
            below = []
            for some, low, high in level:
                axis = int(np.ptp(some, axis=0).argmax()) if len(some) else 0
                border = float(np.median(some[:, axis])) if len(some) else 0.0
                if len(some) and border == some[:, axis].max() > some[:, axis].min():
                    border = float(some[some[:, axis] < border, axis].max())  # else nothing lies beyond it
                border = min(max(border, low[axis]), high[axis])
                self.axis.append(axis)
                self.border.append(border)
                right = some[:, axis] > border
                for part, side in ((some[~right], 0), (some[right], 1)):
                    a, b = low.copy(), high.copy()
                    (a if side else b)[axis] = border
                    below.append((part, a, b))
            level = below
        self.axis, self.border = np.array(self.axis, int), np.array(self.border)
        self.low, self.high = (np.stack([x[i] for x in level]) for i in (1, 2))

    def of(self, points: np.ndarray) -> np.ndarray:
        """The box of each point."""
        node = np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axis[node]] > self.border[node])
        return node - (2**self.depth - 1)

    def within(self, points: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a point's place and a box that has a place within the point's reach."""
        row, node = np.arange(len(points)), np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            value, border, far = points[row, self.axis[node]], self.border[node], reach[row]
            left, right = value - far <= border, value + far >= border
            row, node = np.r_[row[left], row[right]], np.r_[2 * node[left] + 1, 2 * node[right] + 2]
        box, point = node - (2**self.depth - 1), points[row]
        gap = np.maximum(np.maximum(self.low[box] - point, point - self.high[box]), 0)
        near = np.sqrt((gap**2).sum(1)) <= reach[row]
        return row[near], box[near]


def _points(table: pa.Table, names: list[str]) -> np.ndarray:
    return np.stack([table[name].to_numpy() for name in names], 1).astype(float)


def _nearest(points: np.ndarray, weights: np.ndarray, asked: np.ndarray, reach: np.ndarray, k: int
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each of ``asked`` the nearest points within its reach that hold ``k`` players together: places
    in ``asked`` and in ``points``, and distances, sorted by the first and the last."""
    found, step = [], max(1, HELD // len(points))
    for start in range(0, len(asked), step):
        some = asked[start:start + step]
        distance = np.sqrt(sum((some[:, None, i] - points[:, i]) ** 2 for i in range(points.shape[1])))
        near = np.argpartition(distance, k - 1)[:, :k] if len(points) > k else np.tile(np.arange(len(points)), (len(some), 1))
        distance = np.take_along_axis(distance, near, 1)
        order = np.argsort(distance, 1, kind="stable")
        near, distance = np.take_along_axis(near, order, 1), np.take_along_axis(distance, order, 1)
        before = weights[near].cumsum(1) - weights[near]
        row, place = np.nonzero((before < k) & (distance <= reach[start:start + step, None]))
        found.append((row + start, near[row, place], distance[row, place]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def nearest_players(scores: DataFrame, key: str, names: list[str], k: int = 10) -> DataFrame:
    """For each row of ``scores`` (a unique ``key`` and the numbers ``names``, null and NaN counting as 0)
    its ``k`` nearest others by Euclidean distance: key, place from 1, similar_ + key and distance.
    Which of equally near ones come first, or at all on the last place, is open."""
    value = [F.coalesce(F.nanvl(F.col(name).cast("double"), F.lit(0.0)), F.lit(0.0)) + F.lit(0.0) for name in names]
    axes = [f"x{i}" for i in range(len(names))]
    players = stored(scores.select(F.col(key).alias("key"), *[v.alias(a) for v, a in zip(value, axes, strict=True)])
                     .withColumn("point", F.xxhash64(*axes)), "career_points")
    # A point needs k + 1 of its players at most, as one of them may be the one who asks.
    place = F.row_number().over(Window.partitionBy("point", *axes).orderBy("key"))
    first = players.withColumn("place", place).where(F.col("place") <= k + 1)
    points = stored(first.groupBy("point", *axes).agg(F.sort_array(F.collect_list("key")).alias("keys")), "score_points")
    count = points.count()
    sample = points.select(*axes).sample(min(1.0, SAMPLE_POINTS / max(count, 1)), seed=1).toPandas().to_numpy()
    boxes = Boxes(sample, -(-count // BOX_POINTS))
    found_schema = ", ".join(["point long", *[f"{a} double" for a in axes], "distance double", "other string"])

    @F.pandas_udf("int")
    def box_of(*columns: pd.Series) -> pd.Series:
        return pd.Series(boxes.of(np.stack([c.to_numpy() for c in columns], 1)))

    boxed = stored(points.withColumn("box", box_of(*axes)), "boxed_points")

    def search(box: pa.Table, asked: pa.Table) -> pa.Table:
        keys = box["keys"].combine_chunks()
        if not len(box) or not len(asked):
            row, other, distance = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        else:
            weights = pc.list_value_length(keys).to_numpy().astype(np.int64)
            row, near, distance = _nearest(_points(box, axes), weights, _points(asked, axes), asked["reach"].to_numpy(), k + 1)
            # A row for each player of the points found.
            times, starts = weights[near], weights.cumsum() - weights
            nth = np.arange(times.sum()) - np.repeat(times.cumsum() - times, times)
            row, distance, other = np.repeat(row, times), np.repeat(distance, times), np.repeat(starts[near], times) + nth
        return pa.table([*[asked[c].take(pa.array(row)).cast(t) for c, t in [("point", pa.int64()), *[(a, pa.float64()) for a in axes]]],
                         pa.array(distance, pa.float64()), pc.list_flatten(keys).take(pa.array(other)).cast(pa.string())],
                        names=["point", *axes, "distance", "other"])

    def searched(asked: DataFrame) -> DataFrame:
        return boxed.groupBy("box").cogroup(asked.groupBy("box")).applyInArrow(search, found_schema)

    # First every point searches its own box, then all others that are within the reach found there.
    own = stored(searched(boxed.select("box", "point", *axes, F.lit(float("inf")).alias("reach"))), "own_box")
    reach = own.groupBy("point", *axes).agg(F.count("*").alias("found"), F.max("distance").alias("reach")).withColumn(
        "reach", F.when(F.col("found") > k, F.col("reach")).otherwise(float("inf")))

    def boxes_within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _points(batch, axes)
            row, box = boxes.within(rows, batch["reach"].to_numpy())
            other = box != boxes.of(rows)[row]
            yield pa.RecordBatch.from_arrays([pa.array(box[other], pa.int32()), *batch.take(pa.array(row[other])).columns],
                                             ["box", *batch.schema.names])

    asked_schema = ", ".join(["box int", "point long", *[f"{a} double" for a in axes], "reach double"])
    further = searched(reach.select("point", *axes, "reach").mapInArrow(boxes_within, asked_schema))
    pairs = own.unionByName(further)
    order = Window.partitionBy("point", *axes).orderBy("distance", "other")
    nearest = (pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
               .groupBy("point", *axes).agg(F.sort_array(F.collect_list(F.struct("distance", "other"))).alias("near")))
    return (players.join(nearest, ["point", *axes])
            .select("key", F.posexplode(F.slice(F.filter("near", lambda x: x["other"] != F.col("key")), 1, k)))
            .select(F.col("key").alias(key), (F.col("pos") + 1).alias("place"),
                    F.col("col.other").alias(f"similar_{key}"), F.col("col.distance").alias("distance")))


def similar_players_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most similar careers of every player."""
    t = Tables(spark, data_dir)
    return nearest_players(career_rankings(t.people, t.batting, t.pitching, t.fielding), "playerID", SCORES)
