"""Exact duplicates by radix tries of whole texts.

Texts are compared without their white space. Each task first puts its documents into
a trie, so that thousands of copies leave it as one text with a count. These texts
meet by length and content hash, where further tries join what tasks have found.
Terminal nodes hold the copy to keep. A trie that grows too large hands its largest
subtree on; copies that come later simply meet it in the next step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballpark.llm.row_keys import KEY, first_of_each, with_keys
from ballpark.llm.storage import stored

WHITE_SPACE = b" \t\n\x0b\x0c\r"
TRIE_BYTES = 64 << 20
LAST = 2**63 - 1


class Node:
    """A label, the nodes below by their first byte, and what is known of a text that
    ends here."""

    __slots__ = ("below", "found", "label")

    def __init__(self, label: bytes, found: list | None = None):
        self.label, self.below, self.found = label, {}, found


def shared_prefix(a: bytes, b: bytes) -> int:
    """The number of leading bytes that are equal."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class PatriciaTrie:
    """Maps whole byte strings to mutable records, sharing common prefixes."""

    def __init__(self):
        self.root, self.bytes = Node(b""), 0

    def record(self, text: bytes, new: Callable[[], list]) -> list:
        """The record of ``text``, made by ``new`` when the text is."""
        node, at = self.root, 0
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                child = node.below[text[at]] = Node(text[at:], new())
                self.bytes += len(child.label) + 400
                return child.found
            if not text.startswith(child.label, at):
                same = shared_prefix(child.label, text[at:at + len(child.label)])
                upper = node.below[text[at]] = Node(child.label[:same])
                child.label = child.label[same:]
                upper.below[child.label[0]] = child
                self.bytes += 400
                child = upper
            node, at = child, at + len(child.label)
        if node.found is None:
            node.found = new()
        return node.found

    def take(self, key: int | None = None) -> Iterator[tuple[bytes, list]]:
        """Remove and yield everything, or the subtree that starts with byte ``key``."""
        if key is None:
            stack, self.root, self.bytes = [(b"", self.root)], Node(b""), 0
        else:
            stack = [(b"", self.root.below.pop(key))]
        while stack:
            above, node = stack.pop()
            text = above + node.label
            if node.found is not None:
                yield text, node.found
            stack += [(text, below) for below in node.below.values()]

    def largest(self) -> int:
        """The first byte of the subtree that holds the most bytes."""
        def held(node: Node) -> int:
            total, stack = 0, [node]
            while stack:
                top = stack.pop()
                total += len(top.label) + 400
                stack += top.below.values()
            return total

        sizes = {key: held(node) for key, node in self.root.below.items()}
        key = max(sizes, key=sizes.get)
        self.bytes -= sizes[key]
        return key


PARTIAL = "doc_id long, part long, chars long, copies long, content binary"
OWNERS = "part long, keep_id long, group_size long, text_sha256 string"


def _partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document with the number of its text, and a row for each text
    with its best copy. Records: number, characters, doc_id, copies."""
    trie, number = PatriciaTrie(), TaskContext.get().partitionId() << 33

    def rows(found: Iterator[tuple[bytes, list]]) -> Iterator[pa.RecordBatch]:
        columns, held = [[], [], [], [], []], 0
        for text, (part, chars, doc_id, copies) in found:
            for column, value in zip(columns, (doc_id, part, chars, copies, text), strict=True):
                column.append(value)
            held += len(text)
            if held > 4 << 20:
                yield batch(columns)
                columns, held = [[], [], [], [], []], 0
        yield batch(columns)

    def batch(columns: list[list]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 4 + [pa.binary()]
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)],
            ["doc_id", "part", "chars", "copies", "content"])

    for some in batches:
        ids, parts = some.column(0).to_pylist(), []
        for doc_id, text, chars in zip(ids, some.column(1), some.column(2).to_pylist(), strict=True):
            content = (text.as_py() or b"").translate(None, WHITE_SPACE)
            record = trie.record(content, lambda: [None, -1, None, 0])
            if record[0] is None:
                record[0], number = number, number + 1
            if (chars, -(LAST if doc_id is None else doc_id)) > (
                    record[1], -(LAST if record[2] is None else record[2])):
                record[1:3] = chars, doc_id
            record[3] += 1
            parts.append(record[0])
            if trie.bytes > TRIE_BYTES:
                yield from rows(trie.take(trie.largest()))
        none = [None] * len(ids)
        yield batch([ids, parts, none, none, none])
    yield from rows(trie.take())


def _owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts come sorted by length and hash. One trie holds those of one length and
    hash at a time. Records: characters, doc_id, copies, numbers of the parts."""
    trie, now = PatriciaTrie(), None

    def rows() -> pa.RecordBatch:
        out = [(part, doc_id, copies, digest)
               for text, (_, doc_id, copies, parts) in trie.take()
               for digest in [hashlib.sha256(text).hexdigest()] for part in parts]
        columns = zip(*out, strict=True) if out else ([], [], [], [])
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in
             zip(columns, [pa.int64()] * 3 + [pa.string()], strict=True)],
            ["part", "keep_id", "group_size", "text_sha256"])

    for some in batches:
        for length, spread, part, chars, doc_id, copies, text in zip(
                *(some.column(i).to_pylist() for i in range(6)), some.column(6), strict=True):
            if (length, spread) != now:
                if trie.bytes > 1 << 20:
                    yield rows()
                now = length, spread
            record = trie.record(text.as_py(), lambda: [-1, None, 0, []])
            if (chars, -(LAST if doc_id is None else doc_id)) > (
                    record[0], -(LAST if record[1] is None else record[1])):
                record[:2] = chars, doc_id
            record[2] += copies
            record[3].append(part)
    yield rows()


def exact_groups(documents: DataFrame) -> DataFrame:
    """For each row of ``documents`` (doc_id, text) the copy that stays, which has the
    most characters and then the smallest doc_id, the size of its group, and the
    SHA-256 of the text without white space. A null text counts as empty; empty texts
    are copies of each other. A null doc_id comes after all others."""
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("content"),
                            F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("chars"))
    parts = stored(rows.mapInArrow(_partial, PARTIAL), "texts")
    keys = ["length", "spread"]
    owners = (parts.where("content is not null")
              .select(F.octet_length("content").alias("length"), F.xxhash64("content").alias("spread"),
                      "part", "chars", "doc_id", "copies", "content")
              .repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_owners, OWNERS))
    return (parts.where("content is null").select("doc_id", "part").join(owners, "part")
            .select("doc_id", "keep_id", "group_size", "text_sha256"))


def distinct_texts(documents: DataFrame) -> DataFrame:
    """``documents`` without all but one copy of each text, the one with the most characters
    and then the smallest doc_id. Ids may be null or repeat."""
    rows = with_keys(documents)
    groups = (exact_groups(rows.select(F.col(KEY).alias("doc_id"), "text"))
              .select(F.col("doc_id").alias(KEY), F.col("keep_id").alias("group")))
    longest = -F.coalesce(F.char_length("text"), F.lit(0))
    return first_of_each(rows, groups, longest).select(*documents.columns)


def duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays: doc_id, keep_id, group_size, kept and
    text_sha256."""
    groups = exact_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", "keep_id", "group_size",
                         F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
