"""Personal data: e-mail addresses, IP addresses, payment cards and phone numbers.

Patterns with checks find the regular forms. A semi-Markov conditional random field,
trained on these, adds spans of other forms: it scores whole segments by features of
their digits, shape and surroundings and chooses boundaries and kinds together.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARKED = re.compile(r"[0-9@]")
#: Ends the words that segments are made of.
BREAK = re.compile(r"[\s,;:\"'=<>]|\Z")
MAX_WORDS = 5
Span = tuple[int, int, int]  # place in KINDS, start, end


def luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> list[Span]:
    """The regular forms by kind and start. Within a kind, matches are leftmost and don't
    overlap; those that fail a check are dropped."""
    if not MARKED.search(text):
        return []
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            end = match.end()
            found.append((0, start, end))
        at = text.find("@", max(at + 1, end))
    found += [(1, *m.span()) for m in IP.finditer(text)
              if all(len(part) < 4 and int(part or 0) < 256 for part in (x.lstrip("0") for x in m[0].split(".")))]
    found += [(2, *m.span()) for m in CARD.finditer(text)
              if 16 <= len(digits := _digits(m[0])) <= 19 and luhn(digits)]
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def islands(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of words with a digit or an at sign, one character apart: each word's start
    and end without closing punctuation."""
    run: list[tuple[int, int]] = []
    end, mark = 0, MARKED.search(text)
    while mark:
        start = mark.start()
        while start > end and not BREAK.match(text, start - 1):
            start -= 1
        if run and start != end + 1:
            yield run
            run = []
        end = BREAK.search(text, mark.end()).start()
        run.append((start, start + len(text[start:end].rstrip(".!?"))))
        mark = MARKED.search(text, end)
    if run:
        yield run


def features(text: str, start: int, end: int) -> list[str]:
    """What a whole segment looks like, and the word before it."""
    span = text[start:min(end, start + 80)]
    digits = _digits(span)
    shape = re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]+", "9", span))
    before = text[max(0, start - 15):start].split()
    return ["any", f"digits {len(digits)}", f"shape {shape}", f"marks {''.join(sorted(set(shape)))}",
            f"groups {'-'.join(str(len(x)) for x in re.findall('[0-9]+', span))}",
            f"luhn {len(digits) > 12 and luhn(digits)}", f"before {before[-1].lower() if before else ''}"]


class SegmentModel:
    """Weights by kind and feature. Words outside of entities score 0."""

    def __init__(self, weights: dict[tuple[int, str], float] | None = None):
        self.weights = weights or {}

    def segments(self, text: str, words: list[tuple[int, int]]) -> list[tuple[int, int, list[str], list[float]]]:
        """Segments of up to MAX_WORDS words: first word, word after, features, scores."""
        out = []
        for i in range(len(words)):
            for j in range(i + 1, min(i + MAX_WORDS, len(words)) + 1):
                seen = features(text, words[i][0], words[j - 1][1])
                out.append((i, j, seen, [sum(self.weights.get((kind, name), 0.0) for name in seen)
                                         for kind in range(len(KINDS))]))
        return out

    def best(self, text: str, words: list[tuple[int, int]]) -> list[Span]:
        """The segmentation with the highest score."""
        best: list[tuple[float, Span | None, int]] = [(0.0, None, 0)]
        ending = defaultdict(list)
        for i, j, _, scores in self.segments(text, words):
            ending[j].append((i, scores))
        for j in range(1, len(words) + 1):
            options = [(best[j - 1][0], None, j - 1)]
            for i, scores in ending[j]:
                kind = max(range(len(KINDS)), key=scores.__getitem__)
                options.append((best[i][0] + scores[kind], (kind, words[i][0], words[j - 1][1]), i))
            best.append(max(options, key=lambda option: option[0]))
        found, at = [], len(words)
        while at:
            _, span, at = best[at]
            if span:
                found.append(span)
        return found[::-1]

    def learn(self, text: str, words: list[tuple[int, int]], spans: set[Span], rate: float) -> None:
        """A gradient step on the log-likelihood of ``spans`` among all segmentations."""
        segments, n = self.segments(text, words), len(words)
        starting, ending = defaultdict(list), defaultdict(list)
        for i, j, _, scores in segments:
            total = float(np.logaddexp.reduce(scores))
            starting[i].append((j, total))
            ending[j].append((i, total))
        ahead, behind = [0.0] * (n + 1), [0.0] * (n + 1)
        for j in range(1, n + 1):
            ahead[j] = float(np.logaddexp.reduce([ahead[j - 1], *(ahead[i] + s for i, s in ending[j])]))
        for i in range(n - 1, -1, -1):
            behind[i] = float(np.logaddexp.reduce([behind[i + 1], *(behind[j] + s for j, s in starting[i])]))
        for i, j, seen, scores in segments:
            for kind, score in enumerate(scores):
                true = (kind, words[i][0], words[j - 1][1]) in spans
                step = rate * (true - math.exp(ahead[i] + score + behind[j] - ahead[n]))
                if abs(step) > 1e-4:
                    for name in seen:
                        self.weights[kind, name] = self.weights.get((kind, name), 0.0) + step


def fit(documents: DataFrame, sample: int = 2000, rounds: int = 4) -> SegmentModel:
    """Train on the whole texts of at most ``sample`` documents with a digit or an at
    sign, those with the smallest hashes of their ids. The patterns label them."""
    some = (documents.where(F.col("text").rlike("[0-9@]") & F.col("doc_id").isNotNull()).select("doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts = documents.select("doc_id", "text").where(F.col("text").isNotNull())
    rows = texts.join(F.broadcast(some), "doc_id").collect()
    rows.sort(key=lambda row: (row["doc_id"], row["text"]))
    cases = []
    for row in rows:
        spans = set(pattern_spans(row["text"]))
        for words in islands(row["text"]):
            starts, ends = {w[0] for w in words}, {w[1] for w in words}
            inside = {s for s in spans if s[1] < words[-1][1] and s[2] > words[0][0]}
            if len(words) <= 50 and all(s[1] in starts and s[2] in ends for s in inside):
                cases.append((row["text"], words, inside))
    model = SegmentModel()
    for turn in range(rounds):
        for text, words, spans in cases:
            model.learn(text, words, spans, 0.3 / (1 + turn))
    return model


def all_spans(text: str, model: SegmentModel) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and these with the model's that overlap none of them."""
    base = pattern_spans(text)
    taken = sorted((start, end) for _, start, end in base)
    more, at = [], 0
    for words in islands(text):
        while at < len(taken) and taken[at][1] <= words[0][0]:
            at += 1
        if at < len(taken) and taken[at][0] <= words[0][0] and taken[at][1] >= words[-1][1]:
            continue
        near = [span for span in taken[max(0, at - 4):at + 4 * len(words)]]
        more += [s for s in model.best(text, words) if all(s[2] <= a or s[1] >= b for a, b in near)]
    return base, sorted(base + more)


def find_personal_data(documents: DataFrame, model: SegmentModel) -> DataFrame:
    """doc_id with two lists of ``kind:start:end`` (code points, end exclusive) for every
    whole text: base, what the patterns find, and spans, with the model's additions. A
    null text counts as empty."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [[], []]
            for text in batch.column(1):
                for out, spans in zip(lists, all_spans(text.as_py() or "", model), strict=True):
                    out.append([f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.list_(pa.string())) for x in lists)],
                ["doc_id", "base", "spans"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, base array<string>, spans array<string>")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: doc_id, the patterns' matches by kind, the
    SHA-256 of their spans, and all spans."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = find_personal_data(documents, fit(documents))
    counts = [F.expr(f"cast(size(filter(base, x -> startswith(x, '{kind}:'))) as long)").alias(f"n_{kind}")
              for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.array_join("base", ","), 256).alias("base_sha256"),
                        F.array_join("spans", ",").alias("spans"))
