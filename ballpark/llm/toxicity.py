"""Toxicity by compression distance.

A window of text that shares vocabulary with a dictionary compresses better with
it. Two zstandard dictionaries are trained, one on toxic and one on ordinary
text, and the difference between a window's two compressed lengths tells how
toxic it is. A calibrated logistic curve turns a document's windows into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words count by their first six bytes, so that endings don't hide a stem.
STEM = re.compile(rb"([a-z\x80-\xff]{1,6})[a-z\x80-\xff]*")
WINDOW_WORDS = 12
DICTIONARY_BYTES = 16_384
#: Ends both dictionaries and starts each window, so that every window is stored
#: compressed and its length shows even a single further match.
ANCHOR = b"QJXKZVWYGPBMFHUDCLRSNIOATEQXJZKWVYPGMBHFDULCSRINTAOE"
REJECT_FROM = 0.3


def _stems(text: str | None) -> list[bytes]:
    return STEM.findall((text or "").encode().lower())


def _laid_out(stems: list[bytes]) -> bytes:
    """Seven bytes for each stem: only whole stems match, never parts of two."""
    return b"".join([b" " + stem.ljust(6, b"_") for stem in stems])


def _occurrences(texts: list[str]) -> Counter:
    """Stems by the number of different neighbourhoods they occur in: copies of a
    text add nothing."""
    around = set()
    for text in texts:
        words = [b"", *_stems(text), b""]
        around.update(zip(words, words[1:], words[2:], strict=False))
    return Counter(word for _, word, _ in around)


def _typical(own: Counter, other: Counter) -> bytes:
    """The words that are surely more frequent in ``own`` than in ``other``, the
    most frequent last, where zstandard reaches them most cheaply."""
    odds = math.log(max(other.total(), 1) / max(own.total(), 1))

    def surely(word: bytes) -> float:
        a, b = own[word] + 0.5, other[word] + 0.5
        return odds + math.log(a / b) - 2.6 * math.sqrt(1 / a + 1 / b)

    words = sorted((w for w in own if own[w] > 2 and surely(w) > 1), key=lambda w: (own[w], w))
    return _laid_out(words)[-DICTIONARY_BYTES:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """The fast strategy with a target length stores literals as they are, so that
    lengths differ by matches alone."""
    parameters = zstandard.ZstdCompressionParameters(
        window_log=15, hash_log=13, chain_log=13, search_log=1, min_match=7,
        strategy=zstandard.STRATEGY_FAST, target_length=1, write_content_size=False, write_checksum=False,
        write_dict_id=False)
    content = zstandard.ZstdCompressionDict(dictionary + ANCHOR,
                                            dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=parameters)


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries, and the weights of the calibration: a constant, the
    largest gain of a window, the summed gains and the share of windows with one."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, float, float, float] = (0.0, 0.0, 0.0, 0.0)

    def features(self, texts: list[str | None]) -> np.ndarray:
        toxic, ordinary = _compressor(self.toxic).compress, _compressor(self.ordinary).compress
        rows = np.zeros((len(texts), 4))
        rows[:, 0] = 1
        for row, text in zip(rows, texts, strict=True):
            stems = _stems(text)
            gains = []
            for start in range(0, len(stems), WINDOW_WORDS):
                window = ANCHOR + _laid_out(stems[start:start + WINDOW_WORDS])
                gains.append(len(ordinary(window)) - len(toxic(window)))
            clear = [gain - 2 for gain in gains if gain > 2]
            if clear:
                row[1:] = max(clear) / 4, math.log1p(sum(clear)), len(clear) / len(gains)
        return rows

    def score(self, texts: list[str | None]) -> np.ndarray:
        return _logistic(self.features(texts) @ np.array(self.weights))

    def column(self, text: str | Column) -> Column:
        """The score of each whole text, 0 to 1; null counts as empty."""
        @F.arrow_udf("double")
        def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield pa.array(self.score(batch.to_pylist()), pa.float64())

        return scores(text)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _calibrated(features: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, ...]:
    """Ridge logistic regression by Newton's method."""
    w = np.zeros(features.shape[1])
    ridge = np.diag([1e-3, *[0.1] * (len(w) - 1)])
    for _ in range(50):
        p = _logistic(features @ w)
        slope = features.T @ (weight * (toxic - p)) - ridge @ w
        curve = (features.T * (weight * p * (1 - p))) @ features + ridge
        step = np.linalg.solve(curve, slope)
        w += np.clip(step, -2, 2)
        if abs(step).max() < 1e-8:
            break
    return tuple(w.tolist())


def fit(documents: DataFrame, labels: DataFrame, per_class: int = 3000) -> ToxicityModel:
    """Train on the whole texts of at most ``per_class`` documents of either label,
    those with the smallest hashes of their ids; two thirds of them make the
    dictionaries and one third the calibration, weighted back to the labels' shares.

    ``labels`` has doc_id and toxic (0 or 1; other values are passed over). With
    one class absent the score is the constant share of toxic labels.
    """
    known = labels.select("doc_id", "toxic").where("doc_id is not null and toxic in (0, 1)")
    total = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    draw = F.xxhash64("doc_id")
    some = [known.where(F.col("toxic") == kind).orderBy(draw, "doc_id").limit(per_class)
            for kind in (0, 1)]
    rows = (documents.select("doc_id", "text")
            .join(F.broadcast(some[0].union(some[1])), "doc_id")
            .select("toxic", "text", draw.alias("draw")).collect())
    rows.sort(key=lambda row: (row["draw"], row["text"] or ""))
    parts = {kind: [row["text"] or "" for row in rows if row["toxic"] == kind] for kind in (0, 1)}
    if not parts[0] or not parts[1]:
        share = total.get(1, 0) / max(sum(total.values()), 1)
        return ToxicityModel(b"", b"", (math.log((share + 1e-3) / (1 - share + 1e-3)), 0, 0, 0))
    learn = {kind: texts[: max(1, len(texts) * 2 // 3)] for kind, texts in parts.items()}
    tune = {kind: texts[len(learn[kind]):] or texts for kind, texts in parts.items()}
    seen = {kind: _occurrences(texts) for kind, texts in learn.items()}
    model = ToxicityModel(_typical(seen[1], seen[0]), _typical(seen[0], seen[1]))
    weight = np.concatenate([np.full(len(tune[k]), total[k] / len(tune[k])) for k in (0, 1)])
    return ToxicityModel(model.toxic, model.ordinary, _calibrated(
        model.features(tune[0] + tune[1]), np.repeat([0, 1], [len(tune[0]), len(tune[1])]),
        weight * len(weight) / weight.sum()))


def held_out() -> Column:
    """Whether a document is kept out of training to measure the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that a classifier trained on ``labels`` doesn't reject."""
    model = fit(documents, labels)
    return documents.where(model.column("text") < REJECT_FROM)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document: doc_id, held_out, score and predicted (1 from
    a score of 0.3). Held-out rows give no labels. A null text scores as empty."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    model = fit(documents, labels)
    return (documents.select("doc_id", held_out().alias("held_out"), model.column("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= REJECT_FROM).cast("int")))
