"""Removal of long byte strings that occurred before, by suffix arrays.

Any two equal strings of 100 bytes choose the same 50 bytes inside them, those with the
smallest hash. The strings of a text that choose the same place are one run, and only runs
that chose equal bytes can share strings. Runs travel as hashes: equal ones meet first, and
all but one of them are settled. The bytes of different runs that chose the same are then
put in a suffix array, where equal strings are next to each other, so that the first of
them is known.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballpark.llm.storage import stored
from ballpark.llm.suffix_array import common_prefixes, suffix_array

LENGTH, CHOSEN = 100, 50
BASE = 0x9E3779B97F4A7C15
#: A random number for each byte value, so that hashes of similar strings are unrelated.
VALUE = np.random.default_rng(5).integers(1, 2**64 - 1, 256, np.uint64)
#: Strings are looked at in parts of a long text, to bound memory.
PART = 1 << 20


@lru_cache(maxsize=2)
def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(PART + 2 * LENGTH, base, np.uint64)]))


def _sums(part: np.ndarray) -> np.ndarray:
    """Running sums from which ``_hashes`` takes the hash of any piece of ``part``."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(VALUE[part] * _powers(BASE)[:len(part)])])


def _hashes(sums: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    found = (sums[starts + lengths] - sums[starts]) * _powers(pow(BASE, -1, 2**64))[starts]
    found = (found ^ (found >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return found ^ (found >> np.uint64(32))


def runs(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each run the hash of the chosen bytes, the hash of all its bytes, the start of
    its first string and the number of strings, for one part of the text after the other."""
    for first in range(0, len(text) - LENGTH + 1, PART):
        part = np.frombuffer(text, np.uint8, min(PART + LENGTH - 1, len(text) - first), first)
        sums = _sums(part)
        hashes = _hashes(sums, np.arange(len(part) - CHOSEN + 1), CHOSEN)
        near = np.lib.stride_tricks.sliding_window_view(hashes, LENGTH - CHOSEN + 1)
        place = near.argmin(axis=1) + np.arange(len(near))
        starts = np.flatnonzero(np.diff(place, prepend=-1))
        counts = np.diff(starts, append=len(place))
        whole = _hashes(sums, starts, counts + LENGTH - 1) + counts.astype(np.uint64)
        yield hashes[place[starts]].view(np.int64), whole.view(np.int64), starts + first, counts


def repeated(fragments: list[bytes]) -> list[np.ndarray]:
    """For fragments in the order of the text, which of their strings of LENGTH bytes
    occur in an earlier fragment or earlier in the same one."""
    text: list[int] = []
    for i, fragment in enumerate(fragments):
        text += [byte + len(fragments) for byte in fragment]
        text.append(len(fragments) - 1 - i)  # separators differ, so no string spans two fragments
    order = suffix_array(text)
    shared = common_prefixes(text, order)
    seen = np.zeros(len(text), bool)
    at = 0
    while at < len(order):
        end = at + 1
        while end < len(order) and shared[end] >= LENGTH:
            end += 1
        if end > at + 1:
            same = order[at:end]
            seen[same] = True
            seen[min(same)] = False
        at = end
    ends = np.cumsum([0, *(len(fragment) + 1 for fragment in fragments)])
    return [seen[a:a + len(f) - LENGTH + 1] for a, f in zip(ends, fragments, strict=False)]


def _batch(names: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names.split())


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = "chosen whole doc_id place"
    for batch in batches:
        out, held = [], 0
        for doc_id, text, copy in zip(batch.column(0).to_pylist(), batch.column(1),
                                      batch.column(2).to_pylist(), strict=True):
            if doc_id is None or copy is not None:
                continue
            for chosen, whole, starts, counts in runs(text.as_py()):
                out.append((chosen, whole, np.full(len(chosen), doc_id), starts * 64 + counts))
                held += len(chosen)
            if held > 200_000:
                yield _batch(names, *map(np.concatenate, zip(*out, strict=True)))
                out, held = [], 0
        if out:
            yield _batch(names, *map(np.concatenate, zip(*out, strict=True)))


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs come sorted by their chosen bytes, all their bytes and their place. Those equal
    to the one before are repeats; of the others, those stay that chose the same bytes as
    a different run. The last of these waits for the next batch."""
    last, waiting, met = None, None, False

    def marked(some: pa.Table, which: np.ndarray, repeat: bool) -> Iterator[pa.RecordBatch]:
        some = some.filter(pa.array(which))
        return iter(some.append_column("repeat", pa.array(np.full(len(some), repeat))).to_batches())

    for batch in batches:
        if not len(batch):
            continue
        chosen, whole = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        equal = np.concatenate([[last == (chosen[0], whole[0])],
                                (chosen[1:] == chosen[:-1]) & (whole[1:] == whole[:-1])])
        last = chosen[-1], whole[-1]
        rows = pa.Table.from_batches([batch]).select(["chosen", "doc_id", "place"])
        yield from marked(rows, equal, True)
        rows = rows.filter(pa.array(~equal))
        if waiting is not None:
            rows = pa.concat_tables([waiting, rows])
        if len(rows) > 1:
            chosen = rows.column(0).to_numpy()
            same = chosen[1:] == chosen[:-1]
            yield from marked(rows.slice(0, len(rows) - 1), same | np.concatenate([[met], same[:-1]]), False)
            met = bool(same[-1])
        waiting = rows.slice(len(rows) - 1)
    if waiting is not None and met:
        yield from marked(waiting, np.ones(1, bool), False)


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the runs that are listed with each text."""
    for batch in batches:
        out = []
        for doc_id, text, some in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
            if some.is_valid:
                text = text.as_py()
                for run in some.as_py():
                    start, count = divmod(run["place"], 64)
                    out.append((run["chosen"], doc_id, start, text[start:start + count + LENGTH - 1]))
        if out:
            yield _batch("chosen doc_id start fragment", *map(list, zip(*out, strict=True)))


def _candidates(fragments: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """The fragments that may share strings with others, and from where to where: strings
    whose hash no other one has are left out at both ends."""
    counts = np.array([len(fragment) - LENGTH + 1 for fragment in fragments])
    owner, found = np.repeat(np.arange(len(fragments)), counts), []
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    step = PART // (2 * LENGTH)
    for first in range(0, len(fragments), step):
        some = fragments[first:first + step]
        ends = np.cumsum([0, *map(len, some)])[:-1]
        mine = slice(*np.searchsorted(owner, [first, first + len(some)]))
        found.append(_hashes(_sums(np.frombuffer(b"".join(some), np.uint8)),
                             ends[owner[mine] - first] + inside[mine], LENGTH))
    _, kind, times = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[kind] > 1)
    if not len(again):
        return
    who, at = np.unique(owner[again], return_index=True)
    until = np.append(at[1:], len(again)) - 1
    yield from zip(who.tolist(), inside[again[at]].tolist(), (inside[again[until]] + LENGTH).tolist(), strict=True)


def _covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of strings that occurred before. Fragments come by their chosen bytes, then
    in the order of the text."""
    names, now, group = "doc_id start stop", None, []
    out: list[tuple[int, int, int]] = []

    def resolve() -> None:
        known: dict[bytes, tuple[int, int]] = {}
        for i, a, b in _candidates([fragment for _, _, fragment in group]) if len(group) > 1 else ():
            doc_id, start, fragment = group[i]
            if fragment[a:b] in known:  # the same bytes are compared once
                out.append((doc_id, start + a, start + b))
            else:
                known[fragment[a:b]] = doc_id, start + a
        if known:
            for (doc_id, start), strings in zip(known.values(), repeated(list(known)), strict=True):
                edges = np.flatnonzero(np.diff(np.concatenate([[False], strings, [False]]))).reshape(-1, 2)
                out.extend((doc_id, start + a, start + b + LENGTH - 1) for a, b in edges.tolist())

    for batch in batches:
        for chosen, *fragment in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
            if chosen != now:
                resolve()
                now, group = chosen, []
            group.append(fragment)
        if len(out) > 50_000:
            yield _batch(names, *(np.array(x, np.int64) for x in zip(*out, strict=True)))
            out = []
    resolve()
    if out:
        yield _batch(names, *(np.array(x, np.int64) for x in zip(*out, strict=True)))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, ranges in zip(batch.column(0).to_pylist(), batch.column(1),
                                        batch.column(2).to_pylist(), strict=True):
            text, kept, end, spans, removed = text.as_py(), [], 0, 0, 0
            last = -1
            for r in sorted(ranges or [], key=lambda r: r["start"]):
                if r["start"] > last:
                    spans += 1
                if r["start"] > end:
                    kept.append(text[end:r["start"]])
                removed += max(0, r["stop"] - max(end, r["start"]))
                last = end = max(end, r["stop"])
            kept.append(text[end:])
            rows.append((doc_id, len(text), removed, spans, b"".join(kept)))
        yield _batch("doc_id n_bytes n_removed n_spans kept", *(list(x) for x in zip(*rows, strict=True)))


def without_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, which is unique, and text) without the bytes of strings of
    100 bytes that also start earlier, in a document with a smaller doc_id or before in
    the same one: doc_id, n_bytes, n_removed, n_spans and kept, the remaining bytes, which
    may cut characters. Null counts as empty; shorter texts stay as they are, and so do
    those without a doc_id."""
    rows = documents.select(F.col("doc_id").cast("long"),
                            F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("content"))
    # All of a copy of a whole text goes, so only first texts are looked into.
    digests = rows.where(F.octet_length("content") >= LENGTH).select(
        "doc_id", F.octet_length("content").cast("long").alias("stop"), F.sha2("content", 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    copies = stored(digests.join(firsts.where("n > 1"), "digest").where("doc_id > first")
                    .select("doc_id", F.lit(0).cast("long").alias("start"), "stop"), "copies")

    order = ["chosen", "whole", "doc_id", "place"]
    met = stored(rows.join(copies.select("doc_id", "stop"), "doc_id", "left").select("doc_id", "content", "stop")
                 .mapInArrow(_runs, "chosen long, whole long, doc_id long, place long")
                 .repartition("chosen").sortWithinPartitions(*order)
                 .mapInArrow(_met, "chosen long, doc_id long, place long, repeat boolean"), "runs")
    start = F.shiftright("place", 6)
    repeats = met.where("repeat").select(
        "doc_id", start.alias("start"), (start + F.col("place") % 64 + LENGTH - 1).alias("stop"))
    unlike = (met.where("not repeat").groupBy("doc_id")
              .agg(F.collect_list(F.struct("chosen", "place")).alias("runs")))
    # Both joins deal the texts by doc_id alike, so that Spark does it once.
    covered = (rows.join(unlike.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "content", "runs")
               .mapInArrow(_fragments, "chosen long, doc_id long, start long, fragment binary")
               .repartition("chosen").sortWithinPartitions("chosen", "doc_id", "start")
               .mapInArrow(_covered, "doc_id long, start long, stop long"))
    ranges = (covered.unionByName(repeats).unionByName(copies).groupBy("doc_id")
              .agg(F.collect_list(F.struct("start", "stop")).alias("ranges")))
    return (rows.join(ranges.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "content", "ranges")
            .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without repeated strings: doc_id, n_bytes, n_removed,
    n_spans and the SHA-256 of the remaining bytes."""
    kept = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
