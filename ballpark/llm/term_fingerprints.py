"""Fingerprints of documents from the terms that tell them apart.

A text is reduced to its distinct terms within a band of document frequency: terms that many
documents have say nothing about one of them, and very rare ones are often mistakes. The sorted
terms are hashed once for each of several random lexicons, so that a change of some terms leaves
the hashes of the lexicons without these terms as they were. Each lexicon is nested: it holds half
of all terms, a quarter of all, and so on, and a text uses the smallest part that has any of its
terms. Short and long texts thus react alike to a change of the same share.

Document frequencies are counted over all documents in a table of fixed size by term hash. Terms
that share a counter are counted together, which adds the mean number of a document's terms
divided by COUNTERS to the share of a term, 0.03 % at 300 terms.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNTERS, SLICE = 1 << 20, 1 << 14
#: Lexicons, and hexadecimal digits of the hash for each.
LEXICONS, DIGITS = 64, 4
TERM = re.compile(r"\w+")
SEEDS = np.random.default_rng(1).integers(1, 2**63, LEXICONS, np.uint64) | np.uint64(1)


def term_hashes(text: str | None) -> np.ndarray:
    """Hashes of the distinct lower-case terms, sorted."""
    terms = set(TERM.findall((text or "").lower()))
    return np.unique(np.fromiter((zlib.crc32(term.encode("utf-8", "surrogatepass")) for term in terms), np.uint64,
                                 len(terms)))


def mixed(x: np.ndarray) -> np.ndarray:
    """Numbers of 64 bits spread evenly, a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashed(terms: np.ndarray) -> str:
    """A hash for each lexicon, of the terms in its smallest part that has any."""
    places = mixed(terms[None, :] * SEEDS[:, None] + SEEDS[:, None])
    first = places.min(axis=1)
    limits = np.exp2(np.floor(np.log2(np.maximum(first, 1).astype(np.float64))) + 1)  # the part's share of 2**64
    inside = places < limits[:, None]
    sums = mixed((mixed(places) * inside).sum(axis=1, dtype=np.uint64)) >> np.uint64(64 - 4 * DIGITS)
    return "".join(f"{x:0{DIGITS}x}" for x in sums.tolist())


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counters of a task's documents in slices; the last row has their number."""
    counts, documents = np.zeros(COUNTERS, np.int64), 0
    for batch in batches:
        for text in batch.column(0):
            counts[np.unique(term_hashes(text.as_py()) % np.uint64(COUNTERS)).astype(np.int64)] += 1
            documents += 1
    if documents:
        slices = [row.tolist() for row in counts.reshape(-1, SLICE)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([*range(len(slices)), -1], pa.int64()),
             pa.array([*slices, [documents]], pa.list_(pa.int64()))], ["part", "counts"])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices added up by part."""
    sums = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            counts = counts.values.to_numpy()
            sums[part] = sums[part] + counts if part in sums else counts
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()),
                                      pa.array([x.tolist() for x in sums.values()], pa.list_(pa.int64()))],
                                     ["part", "counts"])


def telling_counters(documents: DataFrame, least: float = 0.0005, most: float = 0.02) -> np.ndarray:
    """For each counter whether its terms occur in a share of ``documents`` (text) within the band,
    counted over all of them. A term of a single document is within the band only if that document
    is a share of at least ``least``."""
    table = "part long, counts array<long>"
    rows = (documents.select("text").mapInArrow(_counted, table).repartition("part").mapInArrow(_added, table)
            .collect())  # COUNTERS numbers at most
    found = {row.part: np.array(row.counts) for row in rows}
    total = found.pop(-1, np.zeros(1))[0]
    counts = np.concatenate([found[part] for part in sorted(found)]) if found else np.zeros(COUNTERS)
    return (counts >= least * total) & (counts <= max(most * total, 2))


def fingerprinter(documents: DataFrame, least: float = 0.0005, most: float = 0.02):
    """A function from a text column to its fingerprints by the document frequencies of ``documents``.

    Equal texts have equal fingerprints, and a null text counts as empty. A text without any term in
    the band is reduced to all its terms, and one without terms to itself as a single term."""
    telling = documents.sparkSession.sparkContext.broadcast(telling_counters(documents, least, most))

    def fingerprint(text: str | None) -> str:
        terms = term_hashes(text)
        kept = terms[telling.value[(terms % np.uint64(COUNTERS)).astype(np.int64)]]
        if not len(kept):
            kept = terms if len(terms) else np.array([zlib.crc32((text or "").encode("utf-8", "surrogatepass"))],
                                                     np.uint64)
        return hashed(kept)

    @F.pandas_udf("string")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint)

    return fingerprints


def likeness(one: Column, two: Column) -> Column:
    """The share of lexicons for which two fingerprints agree, from 0 to 1."""
    def hash_of(fingerprint: Column, lexicon: Column) -> Column:
        return F.substr(fingerprint, lexicon * DIGITS + 1, F.lit(DIGITS))

    same = F.filter(F.sequence(F.lit(0), F.lit(LEXICONS - 1)), lambda i: hash_of(one, i) == hash_of(two, i))
    return F.size(same) / LEXICONS
