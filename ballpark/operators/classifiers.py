"""Logistic regression and boosted trees for many training sets at once.

Rows carry a period (a season), and each model learns from the rows of all periods before its
own limit. The models of all limits share one pass over the rows for each step: Newton's method
needs a handful of passes for the logistic models, the trees one for each level. A pass sends the
tasks the small models so far and brings back sums whose size depends on the numbers of models
and features only, never on the rows.

Rows are held as blocks of arrays, spread over the executors. A lost block is rebuilt from the
rows and the trees before it. The trees' sums are of whole numbers, so they don't depend on how
the rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a task, which holds them in memory, and the fewest that are worth a task.
TASK_ROWS, FEWEST_ROWS = 200_000, 3000
#: Rows that set the places where trees may split.
SAMPLE_ROWS = 50_000
#: Gradients count in steps of this size, so that sums of up to 2**32 rows are exact.
STEP = 2.0**-20
#: After so many trees their sum is stored with the rows.
REFRESH = 5
#: Rows of a task that grows trees. Its rows take a few dozen bytes each.
TREE_ROWS = 2_000_000
#: Features share a code while each of its values stands for so many rows on average.
ROWS_OF_CODE = 8


@dataclass
class LogisticWeights:
    """Weights of standardised features and the intercept."""
    weights: np.ndarray
    intercept: float

    def margins(self, rows: np.ndarray) -> np.ndarray:
        return rows @ self.weights + self.intercept

    def parts(self) -> dict:
        return {"weights": self.weights.tolist(), "intercept": self.intercept}

    @classmethod
    def of(cls, parts: dict) -> LogisticWeights:
        return cls(np.array(parts["weights"], float), parts["intercept"])


@dataclass
class BoostedTrees:
    """Complete binary trees: for each inner node a feature and the highest value that goes left,
    infinity if all do, and for each leaf what it adds."""
    features: np.ndarray
    borders: np.ndarray
    leaves: np.ndarray
    start: float

    def margins(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        for features, borders, leaves in zip(self.features, self.borders, self.leaves, strict=True):
            total += leaves[_leaf(rows, every, features, borders)]
        return total

    def parts(self) -> dict:
        return {"features": self.features.tolist(), "borders": self.borders.tolist(),
                "leaves": self.leaves.tolist(), "start": self.start}

    @classmethod
    def of(cls, parts: dict) -> BoostedTrees:
        return cls(np.array(parts["features"], int), np.array(parts["borders"], float),
                   np.array(parts["leaves"], float), parts["start"])


def _leaf(rows: np.ndarray, every: np.ndarray, features: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """The node that each row reaches below the given ones, from 0."""
    node = np.zeros(len(rows), np.int64)
    for _ in range(len(features).bit_length()):
        node = 2 * node + 1 + (rows[every, features[node]] > borders[node])
    return node - len(features)


def standardised(rows: np.ndarray, means: np.ndarray, deviations: np.ndarray) -> np.ndarray:
    """Rows less the means in units of the deviations; columns without deviation become 0."""
    fixed = deviations == 0
    return np.where(fixed, 0.0, (rows - means) / np.where(fixed, 1.0, deviations))


@dataclass
class TrainingRows:
    """Blocks of (features, labels, periods, keys) with counts, means and deviations by limit."""
    blocks: RDD
    limits: list[int]
    counts: np.ndarray
    label_means: np.ndarray
    means: np.ndarray
    deviations: np.ndarray


def _as_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        arrays = [batch.column(0).flatten().to_numpy(), *(batch.column(i).to_numpy() for i in (1, 2, 3))]
        yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in arrays],
                                         ["features", "labels", "periods", "keys"])


def _pooled(moments: list[tuple]) -> tuple:
    """One (count, label mean, means, variances) for all rows of the given ones."""
    n, labels, means, variances = (np.array(x, float) for x in zip(*moments, strict=True))
    share = n / n.sum()
    mean = share @ means
    return n.sum(), share @ labels, mean, share @ (variances + (means - mean) ** 2)


def _moments(part: Iterator[tuple]) -> Iterator[tuple]:
    """For each period of a task's rows its moments."""
    found: dict[int, list[tuple]] = {}
    for features, labels, periods, _ in part:
        for period in np.unique(periods):
            some = periods == period
            rows = features[some]
            found.setdefault(int(period), []).append((len(rows), labels[some].mean(), rows.mean(0), rows.var(0)))
    yield from ((period, _pooled(moments)) for period, moments in found.items())


def training_rows(rows: DataFrame, features: list[str], label: str, period: str, limits: list[int]) -> TrainingRows:
    """``rows`` ready for fitting a model for each of ``limits`` on all earlier periods. Missing
    feature values count as 0. Fails if a limit has no earlier rows."""
    values = [F.coalesce(F.col(f"`{name}`").cast("double"), F.lit(0.0)) for name in features]
    # Keys choose the rows of each tree, so they leave out what only the order of sums changes.
    rounded = [F.rint(value * 1e6) for value in values]
    table = rows.where(F.col(period) < max(limits)).select(
        F.array(*values).alias("features"), F.col(label).cast("double").alias("label"),
        F.col(period).cast("long").alias("period"), F.xxhash64(*rounded, label, period).alias("key"))
    count, first = table.agg(F.count("*"), F.min("period")).first()
    for limit in limits:
        if first is None or first >= limit:
            raise ValueError(f"no training rows before {limit}")
    parts = max(-(-count // TASK_ROWS), min(-(-count // FEWEST_ROWS), rows.sparkSession.sparkContext.defaultParallelism))
    width = len(features)
    blocks = (table.repartition(parts, "key").mapInArrow(
        _as_blocks, "features binary, labels binary, periods binary, keys binary").rdd
        .map(lambda row: (np.frombuffer(row.features).reshape(-1, width), np.frombuffer(row.labels),
                          np.frombuffer(row.periods, np.int64), np.frombuffer(row.keys, np.int64)))
        .persist(StorageLevel.MEMORY_AND_DISK))
    # In a fixed order, as rounding depends on it.
    moments = sorted(blocks.mapPartitions(_moments).collect(), key=lambda row: row[:1] + row[1][:2])
    found = []
    for limit in limits:
        n, label, mean, variance = _pooled([row for period, row in moments if period < limit])
        deviation = np.sqrt(variance)
        deviation[deviation < 1e-9 * np.maximum(1, np.abs(mean))] = 0  # only rounding
        found.append((n, label, mean, deviation))
    return TrainingRows(blocks, list(limits), *(np.array(x) for x in zip(*found, strict=True)))


def _total(of_block, part: Iterator) -> Iterator[np.ndarray]:
    total = None
    for block in part:
        found = of_block(block)
        total = found if total is None else total + found
    if total is not None:
        yield total


def _summed(blocks: RDD, of_block) -> np.ndarray:
    """The sum over all blocks of the array that ``of_block`` gives for each. Above 64 partitions the
    executors add up most of it."""
    sums = blocks.mapPartitions(partial(_total, of_block))
    return sums.treeReduce(np.add) if blocks.getNumPartitions() > 64 else sum(sums.collect())


def _log_loss(limits: list[int], means: np.ndarray, deviations: np.ndarray, weights: np.ndarray,
              models: list[int], block: tuple) -> np.ndarray:
    """For each of ``models`` the loss of its rows with its first and second derivatives."""
    features, labels, periods, _ = block
    width = weights.shape[1]
    out = np.zeros((len(limits), 1 + width + width * width))
    for model in models:
        some = periods < limits[model]
        x = np.c_[standardised(features[some], means[model], deviations[model]), np.ones(some.sum())]
        margin, sign = x @ weights[model], 2 * labels[some] - 1
        p = 1 / (1 + np.exp(-margin))
        out[model] = np.r_[np.logaddexp(0, -sign * margin).sum(), x.T @ (p - labels[some]),
                           ((x.T * (p * (1 - p))) @ x).ravel()]
    return out


def fit_logistic(rows: TrainingRows, strength: float = 1.0, steps: int = 100, tolerance: float = 1e-9
                 ) -> list[LogisticWeights]:
    """For each limit the weights w and intercept b that minimise w²/2 plus ``strength`` times the sum
    of the log losses, found by Newton's method, with half steps while the value rises."""
    width = rows.means.shape[1] + 1
    penalty = np.r_[np.ones(width - 1), 0]
    best = np.zeros((len(rows.limits), width))
    tried, values, directions = best.copy(), np.full(len(best), np.inf), np.zeros_like(best)
    open_models = list(range(len(best)))
    for _ in range(steps):
        found = strength * _summed(rows.blocks, partial(_log_loss, rows.limits, rows.means, rows.deviations, tried,
                                                        list(open_models)))
        for model in list(open_models):
            value = found[model, 0] + (penalty * tried[model] ** 2).sum() / 2
            if value <= values[model] + 1e-12 * abs(value):
                best[model], values[model] = tried[model], value
                slope = found[model, 1:1 + width] + penalty * tried[model]
                curve = found[model, 1 + width:].reshape(width, width) + np.diag(penalty + 1e-12)
                directions[model] = -np.linalg.solve(curve, slope)
            else:
                directions[model] /= 2
            tried[model] = best[model] + directions[model]
            if np.abs(directions[model]).max() < tolerance:
                open_models.remove(model)
        if not open_models:
            break
    return [LogisticWeights(row[:-1], float(row[-1])) for row in best]


def _sampled(share: float, block: tuple) -> np.ndarray:
    return block[0][block[3].view(np.uint64) <= np.uint64(min(share, 1) * (2**64 - 2**12))]


def feature_cuts(rows: TrainingRows, cuts: int) -> list[np.ndarray]:
    """Up to ``cuts`` values of each feature at even ranks among about SAMPLE_ROWS rows, which are
    chosen by hash. Labels play no part. They lie just above a row's value, so that rows whose values
    differ by rounding only are on the same side."""
    some = np.concatenate(rows.blocks.map(partial(_sampled, SAMPLE_ROWS / rows.counts.max())).collect())
    if not len(some):
        some = np.concatenate(rows.blocks.map(partial(_sampled, 1)).collect())
    ranks = np.linspace(0, 1, cuts + 2)[1:-1]
    deviations = rows.deviations.max(0)
    units = 2.0 ** (np.floor(np.log2(np.where(deviations > 0, deviations, 1))) - 20)
    return [np.unique(np.rint(np.quantile(column, ranks, method="lower") / unit) + 0.75) * unit
            for column, unit in zip(some.T, units, strict=True)]


@dataclass
class Bundle:
    """Neighbouring features that have few combinations of bins: the first one's place, the code of
    each row's combination, and the combinations. Many combinations are rows of smaller bundles."""
    first: int
    codes: np.ndarray
    table: np.ndarray
    parts: list[Bundle]

    def by_bin(self, sums: np.ndarray, bin_count: int) -> np.ndarray:
        """From each row of ``sums`` by code those by feature and bin."""
        if self.parts:
            return np.concatenate([part.by_bin(np.stack([np.bincount(part.codes, row, len(part.table)) for row in sums]),
                                               bin_count) for part in self.parts], 1)
        columns = self.table.shape[1]
        places = (self.table + np.arange(columns) * bin_count).ravel()
        return np.stack([np.bincount(places, np.repeat(row, columns), columns * bin_count) for row in sums])


def _bundled(bins: np.ndarray, bin_count: int) -> list[Bundle]:
    """All features in bundles. Sums by code, which are few, give the sums by bin of each feature, so
    that a pass reads a row once for each bundle, not for each feature."""
    most, found, first, codes, count = max(len(bins) // ROWS_OF_CODE, bin_count), [], 0, np.zeros(len(bins), np.int64), 1

    def close(stop: int) -> None:
        example = np.zeros(count, np.int64)
        example[codes] = np.arange(len(bins))
        table = bins[example, first:stop]
        parts = _bundled(table, bin_count) if stop - first > 1 and count > ROWS_OF_CODE * bin_count else []
        found.append(Bundle(first, codes.astype(np.min_scalar_type(count)), table, parts))

    for column in range(bins.shape[1]):
        joint = codes * bin_count + bins[:, column]
        seen = np.zeros(count * bin_count, bool)
        seen[joint] = True
        if seen.sum() > most and column > first:
            close(column)
            first, joint = column, bins[:, column]
            seen = np.zeros(bin_count, bool)
            seen[joint] = True
        codes, count = (seen.cumsum() - 1)[joint], int(seen.sum())
    close(bins.shape[1])
    return found


def _binned(borders: list[np.ndarray], bin_count: int, limits: list[int], starts: np.ndarray, part: Iterator
            ) -> Iterator[tuple]:
    """The rows of a task as one block with the bins of their features. They are sorted by period, so
    that each model's come first; ends has their numbers."""
    some = []
    for features, labels, periods, keys in part:
        bins = np.stack([np.searchsorted(cuts, column) for cuts, column in zip(borders, features.T, strict=True)], 1)
        some.append((bins.astype(np.uint8), labels, periods, keys.view(np.uint64)))
    if some:
        bins, labels, periods, keys = (np.concatenate(x) for x in zip(*some, strict=True))
        order = np.argsort(periods, kind="stable")
        ends = np.searchsorted(periods[order], limits)
        yield (_bundled(bins[order], bin_count), labels[order], keys[order], ends, np.tile(starts[:, None], len(labels)))


def _nodes(bundles: list[Bundle], ends: np.ndarray, trees: list[tuple[np.ndarray, np.ndarray]]
           ) -> list[list[np.ndarray]]:
    """For each of ``trees`` and each model the node that its rows reach, from 0. A row has a bit for each
    split of a tree, set where it goes right, so that a bundle is read once for all splits in it."""
    sides = [[np.zeros(end, np.min_scalar_type(2**features.shape[1] - 1)) for end in ends] for features, _ in trees]
    for bundle in bundles:
        codes, last = bundle.codes.astype(np.intp), bundle.first + bundle.table.shape[1] - 1
        for (features, cuts), of_tree in zip(trees, sides, strict=True):
            for model, side in enumerate(of_tree):
                feature, cut = features[model], cuts[model]
                here = np.flatnonzero(np.isfinite(cut) & (feature >= bundle.first) & (feature <= last))
                if len(here):
                    right = bundle.table[:, feature[here] - bundle.first] > cut[here]
                    side |= (right @ (1 << here)).astype(side.dtype)[codes[:len(side)]]
    found = []
    for (features, _), of_tree in zip(trees, sides, strict=True):
        found.append([])
        for side in of_tree:
            node = np.zeros(len(side), np.uint8)
            for level in range(features.shape[1].bit_length()):
                node = 2 * node + ((side >> (node + np.uint8(2**level - 1))) & 1).astype(np.uint8)
            found[-1].append(node)
    return found


def _with_trees(grown: list, block: tuple) -> tuple:
    """A block whose margins have the latest trees too."""
    bundles, labels, keys, ends, margins = block
    nodes = _nodes(bundles, ends, [tree[:2] for tree in grown])
    return bundles, labels, keys, ends, _risen(margins, grown, nodes)


def _risen(margins: np.ndarray, grown: list, nodes: list[list[np.ndarray]]) -> np.ndarray:
    """``margins`` plus what each grown tree adds at the rows' nodes."""
    margins = margins.copy()
    for (_, _, leaves), of_tree in zip(grown, nodes, strict=True):
        for model, node in enumerate(of_tree):
            margins[model, :len(node)] += leaves[model][node]
    return margins


def _histograms(grown: list, features: np.ndarray, cuts: np.ndarray, tree: int, share: float, bin_count: int,
                block: tuple) -> np.ndarray:
    """Sums of both derivatives by model, node of the tree so far, feature and bin."""
    bundles, labels, keys, ends, margins = block
    *older, reached = _nodes(bundles, ends, [*(tree[:2] for tree in grown), (features, cuts)])
    margins = _risen(margins, grown, older)
    nodes, width = features.shape[1] + 1, bundles[-1].first + bundles[-1].table.shape[1]
    out = np.zeros((len(ends), 2, nodes, width * bin_count))
    draw = (keys ^ np.uint64(tree + 1)) * np.uint64(0x9E3779B97F4A7C15)
    draw = ((draw ^ (draw >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(32)
    drawn = draw < int(share * 2**32)
    slopes = []
    for model, end in enumerate(ends):
        p = 1 / (1 + np.exp(-margins[model, :end]))
        both = p - labels[:end], p * (1 - p)
        for slope in both:
            slope /= STEP
            np.rint(slope, out=slope)
            slope *= drawn[:end]
        slopes.append((reached[model], both))
    for bundle in bundles:
        count, columns = bundle.table.shape
        codes, here = bundle.codes.astype(np.intp), slice(bundle.first * bin_count, (bundle.first + columns) * bin_count)
        for model, (node, both) in enumerate(slopes):
            at = codes[:len(node)] + np.arange(nodes)[node] * count if nodes > 1 else codes[:len(node)]
            for i, slope in enumerate(both):
                out[model, i, :, here] = bundle.by_bin(np.bincount(at, slope, count * nodes).reshape(nodes, count), bin_count)
    return out


def fit_boosted(rows: TrainingRows, trees: int = 400, depth: int = 3, rate: float = 0.03, row_share: float = 0.9,
                column_share: float = 0.9, cuts: int = 31, least_weight: float = 1.0, shrink: float = 1.0,
                seed: int = 42) -> list[BoostedTrees]:
    """For each limit ``trees`` trees for the log loss, which split standardised features.

    Each tree sees a share of the rows and of the features. A split is the one of the highest gain
    by first and second derivatives among the cuts of the features; both sides need ``least_weight``
    in second derivatives, and ``shrink`` is added to it in all leaves."""
    models, width = len(rows.limits), rows.means.shape[1]
    borders, bins, inner = feature_cuts(rows, cuts), cuts + 1, 2**depth - 1
    shares = np.clip(rows.label_means, 1e-6, 1 - 1e-6)
    starts = np.log(shares / (1 - shares))
    blocks = rows.blocks.coalesce(max(int(-(-rows.counts.max() // TREE_ROWS)), rows.blocks.ctx.defaultParallelism))
    state = blocks.mapPartitions(partial(_binned, borders, bins, rows.limits, starts)).persist(StorageLevel.MEMORY_AND_DISK)
    chosen, grown, rng = [], [], np.random.default_rng(seed)
    usable = np.zeros((width, bins), bool)
    for feature, cut in enumerate(borders):
        usable[feature, :len(cut)] = True
    for tree in range(trees):
        if len(grown) == REFRESH:
            older, state = state, state.map(partial(_with_trees, grown)).persist(
                StorageLevel.MEMORY_AND_DISK)
            state.count()
            older.unpersist()
            grown = []
        columns = np.zeros(width, bool)
        columns[rng.permutation(width)[:max(1, round(column_share * width))]] = True
        features, cut = np.zeros((models, 0), np.int64), np.zeros((models, 0))
        for level in range(depth):
            found = STEP * _summed(state, partial(_histograms, grown, features, cut, tree, row_share, bins))
            slope, curve = found.reshape(models, 2, 2**level, width, bins).swapaxes(0, 1)
            left_slope, left_curve = slope.cumsum(-1), curve.cumsum(-1)
            all_slope, all_curve = left_slope[..., :1, -1:], left_curve[..., :1, -1:]
            right_slope, right_curve = all_slope - left_slope, all_curve - left_curve
            gain = (left_slope**2 / (left_curve + shrink) + right_slope**2 / (right_curve + shrink)
                    - all_slope**2 / (all_curve + shrink))
            allowed = (left_curve >= least_weight) & (right_curve >= least_weight) & usable & columns[:, None]
            gain = np.where(allowed, gain, -1).reshape(models, 2**level, -1)
            best = gain.argmax(-1)
            split = np.take_along_axis(gain, best[..., None], -1)[..., 0] > 1e-9
            features = np.c_[features, np.where(split, best // bins, 0)]
            cut = np.c_[cut, np.where(split, best % bins, np.inf)]
        sides = []
        for part, whole in ((left_slope, all_slope), (left_curve, all_curve)):
            left = np.take_along_axis(part.reshape(models, 2**(depth - 1), -1), best[..., None], -1)[..., 0]
            left = np.where(split, left, whole[..., 0, 0])
            sides.append(np.stack([left, whole[..., 0, 0] - left], -1).reshape(models, -1))
        leaves = -rate * sides[0] / (sides[1] + shrink)
        chosen.append((features, cut, leaves))
        grown = [*grown, chosen[-1]]
    state.unpersist()

    def values(model: int, features: np.ndarray, cut: np.ndarray) -> np.ndarray:
        """Places of cuts as standardised values."""
        out = np.full(len(cut), np.inf)
        for i in np.flatnonzero(np.isfinite(cut)):
            border, deviation = borders[features[i]][int(cut[i])], rows.deviations[model][features[i]]
            out[i] = (border - rows.means[model][features[i]]) / deviation if deviation else np.inf
        return out

    return [BoostedTrees(np.stack([features[model] for features, _, _ in chosen]).reshape(trees, inner),
                         np.stack([values(model, features[model], cut[model]) for features, cut, _ in chosen]),
                         np.stack([leaves[model] for _, _, leaves in chosen]), float(starts[model]))
            for model in range(models)]
