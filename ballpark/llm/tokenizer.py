"""Byte-level byte-pair encoding as a finite-state transducer, and its decoding.

A pair-merging vocabulary fixes, for every byte prefix of a word, the one token
that ends its encoding. The transducer's states are the beginnings of tokens, so
their number is that of the vocabulary's tree; the moves that leave a branch are
worked out when a text first makes them. Later tokens start within the bytes of the
current state: what all of these places lead back to is certain and is emitted, so
it looks ahead by little more than the longest token.
"""

from __future__ import annotations

import base64
import codecs
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files: words keep a leading space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: The same for texts of these characters alone, for the faster standard library.
LATIN = re.compile(r"[\t-\r -~À-ÖØ-öø-ɏ]*")
LATIN_SPLIT = re.compile(SPLIT.replace(r"\p{L}", "A-Za-zÀ-ÖØ-öø-ɏ").replace(r"\p{N}", "0-9")
                         .replace(" ?A-Za-zÀ-ÖØ-öø-ɏ+", " ?[A-Za-zÀ-ÖØ-öø-ɏ]+").replace(" ?0-9+", " ?[0-9]+"))
FULL_SPLIT = regex.compile(SPLIT)
#: How many words, pairs of tokens and moves a worker remembers.
WORDS, PAIRS, MOVES = 60_000, 300_000, 100_000
#: Bytes of a word after which its certain tokens are emitted.
HELD = 4096
#: Tokens decoded at a time, and documents handed on at a time.
CHUNK, ROWS = 4096, 500


def split(text: str) -> list[str]:
    """The words that are encoded separately."""
    return (LATIN_SPLIT if LATIN.fullmatch(text) else FULL_SPLIT).findall(text)


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Tokens and their merge ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class Transducer:
    """Encodes words byte by byte. A state is the longest end of the bytes read that begins
    some token; its tokens are those that may end here. Of these, one alone can follow the
    token before it."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.token = ranks, [b""] * (max(ranks.values()) + 1)
        self.moves: dict[int, int] = {}
        self.above, self.byte, self.own = array("i", [0]), bytearray(1), array("i", [-1])
        for token, rank in ranks.items():
            self.token[rank] = token
            node = 0
            for byte in token:
                below = self.moves.get(node << 8 | byte)
                if below is None:
                    below = self.moves[node << 8 | byte] = len(self.own)
                    self.above.append(node)
                    self.byte.append(byte)
                    self.own.append(-1)
                node = below
            self.own[node] = rank
        self.shorter = array("i", [-1]) * len(self.own)
        self.endings: dict[int, tuple[tuple[int, int], ...]] = {}
        self.steps: dict[int, tuple[int, tuple[tuple[int, int], ...]]] = {}
        self.adjacent: dict[int, bool] = {}
        self.made_of: dict[bytes, tuple[bytes, bytes] | None] = {}

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes this one; None for a single byte, and
        an empty pair for a token that merging never reaches."""
        if token not in self.made_of:
            parts, limit = [token[i:i + 1] for i in range(len(token))], self.ranks[token]
            while len(parts) > 2:
                rank, at = min((self.ranks.get(a + b, limit), i)
                               for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
                if rank >= limit:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.made_of[token] = (None if len(parts) == 1 else
                                   (parts[0], parts[1]) if len(parts) == 2 else (b"", b""))
        return self.made_of[token]

    def _apart(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens stay apart when their joined bytes are encoded: undo
        their merges, latest first, and see if the parts that met at the border
        would have merged before."""
        ranks, never = self.ranks, len(self.ranks)
        if self.halves(right) == (b"", b""):
            return False
        if not left:
            return True
        before = never
        while True:
            if ranks.get(left + right, never) < before:
                return False
            a, b = self.halves(left), self.halves(right)
            if b is not None and (a is None or ranks[right] >= ranks[left]):
                before, right = ranks[right] + 1, b[0]
            elif a is not None:
                before, left = ranks[left], a[1]
            else:
                return True

    def _follows(self, pair: int) -> bool:
        """Whether a token can come after another (-1: after none), both in one number."""
        if len(self.adjacent) >= PAIRS:
            self.adjacent.clear()
        before, token = pair >> 32, pair & 0xFFFFFFFF
        found = self.adjacent[pair] = self._apart(self.token[before] if before >= 0 else b"", self.token[token])
        return found

    def _shorter(self, node: int) -> int:
        """The state of the same bytes without the first, or without as many as it takes."""
        if node and self.shorter[node] < 0:
            above = self.above[node]
            self.shorter[node] = self._move(self._shorter(above), self.byte[node]) if above else 0
        return self.shorter[node] if node else 0

    def _move(self, node: int, byte: int) -> int:
        """The state after one more byte."""
        while node and node << 8 | byte not in self.moves:
            node = self._shorter(node)
        return self.moves.get(node << 8 | byte, 0)

    def _step(self, key: int) -> tuple[int, tuple[tuple[int, int], ...]]:
        """For a state, times 256, plus a byte: the next state, times 256, and the rank and
        length of the tokens that may end there, the longest first."""
        node = at = self._move(key >> 8, key & 255)
        if node not in self.endings:
            found = []
            while at:
                if self.own[at] >= 0:
                    found.append((self.own[at], len(self.token[self.own[at]])))
                at = self._shorter(at)
            self.endings[node] = tuple(found)
        if len(self.steps) >= MOVES:
            self.steps.clear()
        step = self.steps[key] = node << 8, self.endings[node]
        return step

    def encode(self, word: bytes) -> list[int]:
        """The tokens of one match of the split pattern."""
        if word in self.ranks:
            return [self.ranks[word]]
        steps, adjacent = self.steps.get, self.adjacent.get
        out, state = [], 0
        last = [-1]  # the last token of the bytes up to each place that is still open
        for start in range(0, len(word), HELD):
            for byte in word[start:start + HELD]:
                state, endings = steps(state + byte) or self._step(state + byte)
                for rank, length in endings:
                    pair = last[-length] << 32 | rank
                    fits = adjacent(pair)
                    if fits or fits is None and self._follows(pair):
                        break
                last.append(rank)
            if len(word) > HELD:
                certain = self._certain(last, self._depth(state >> 8))
                out += self._path(last, certain)
                del last[:certain]
        return out + self._path(last, len(last) - 1)

    def _depth(self, node: int) -> int:
        depth = 0
        while node:
            node, depth = self.above[node], depth + 1
        return depth

    def _certain(self, last: list[int], depth: int) -> int:
        """The place that all later tokens lead back to. They start within the last ``depth`` bytes."""
        open_places = set(range(len(last) - 1 - depth, len(last)))
        while len(open_places) > 1:
            place = max(open_places)
            open_places.remove(place)
            open_places.add(place - len(self.token[last[place]]) if place else 0)
        return open_places.pop()

    def _path(self, last: list[int], place: int) -> list[int]:
        """The tokens that lead to a place, each from where it starts."""
        back = []
        while place:
            back.append(last[place])
            place -= len(self.token[last[place]])
        return back[::-1]


class Encoder(dict):
    """The tokens of whole texts. Short words are remembered, as their packed tokens; when
    there are too many, those go that weren't met since the last time."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.transducer, self.older = Transducer(ranks), {}

    def __missing__(self, word: str) -> bytes:
        tokens = self.older.get(word)
        if tokens is None:
            tokens = array("i", self.transducer.encode(word.encode())).tobytes()
        if len(word) < 64:
            if len(self) >= WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = tokens
        return tokens

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, split(text))), np.int32)


@lru_cache(maxsize=1)
def _encoder(lines: bytes) -> Encoder:
    """Kept for the next tasks of the same worker."""
    return Encoder(read_ranks(lines))


def decode(ids: np.ndarray, token: list[bytes]) -> Iterator[str]:
    """The parts of the text of ``ids``. Tokens may end inside a character: an incremental
    UTF-8 decoder carries its bytes over to the next ones."""
    utf8 = codecs.getincrementaldecoder("utf-8")("replace")
    for start in range(0, len(ids), CHUNK):
        yield utf8.decode(b"".join(map(token.__getitem__, ids[start:start + CHUNK].tolist())))
    yield utf8.decode(b"", True)


def encoded(text: str | Column, lines: bytes) -> Column:
    """The token ids of each whole text by the ranks in ``lines``, without special
    tokens; null counts as empty."""
    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(lines)
        for batch in batches:
            ids = [encoder.encode(value.as_py() or "") for value in batch]
            ends = np.cumsum([0, *map(len, ids)])
            yield pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))

    return ids_of(text)


def decoded(ids: str | Column, lines: bytes) -> Column:
    """The text of each list of token ids. Bytes that are no UTF-8 become replacement
    characters; null counts as an empty list."""
    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = _encoder(lines).transducer.token
        for batch in batches:
            yield pa.array(["".join(decode(value.values.to_numpy(), token)) if value.is_valid else ""
                            for value in batch], pa.string())

    return text_of(ids)


def rank_lines(folder: str | None = None) -> bytes:
    """The rank file in ``folder``, or else in the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def tokenized(documents: DataFrame, lines: bytes | None = None) -> DataFrame:
    """``documents`` with the column ids, the token ids of the text."""
    return documents.withColumn("ids", encoded("text", lines or rank_lines()))


def _digests(encoder: Encoder, text: str) -> tuple[int, str, str]:
    """How many tokens a text has, and the SHA-256 of their ids and of what they decode to."""
    ids, numbers, back = encoder.encode(text), sha256(), sha256()
    for start in range(0, len(ids), CHUNK):
        numbers.update((("," if start else "") + ",".join(map(str, ids[start:start + CHUNK].tolist()))).encode())
    for part in decode(ids, encoder.transducer.token):
        back.update(part.encode())
    return len(ids), numbers.hexdigest(), back.hexdigest()


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again: doc_id, n_tokens, and the SHA-256 of
    the ids (decimal, joined by commas) and of the decoded text. Both happen in one pass,
    so that neither ids nor decoded texts leave the task."""
    lines = rank_lines()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(lines)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                some = batch.slice(start, ROWS)
                found = [_digests(encoder, text.as_py() or "") for text in some.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), *map(pa.array, zip(*found, strict=True))],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
