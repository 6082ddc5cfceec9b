"""Near duplicates by HyperMinHash sketches, confirmed on full shingle sets.

A sketch has a register for each of many buckets of hash values: the leading zeros of
the bucket's smallest value and a few bits after them. Documents that agree in a whole
band of registers meet. There each is compared with the one document that meets most
others, the center, which links most members of large groups without looking at all their
pairs. Members that stay apart are described by how they differ from what most members
have. Two of them are only similar if they share enough of these differences, which is
tested from the rarest on, so that few pairs are left. Their similarity is estimated from
the sketches before it is confirmed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from ballpark.llm.components import components
from ballpark.llm.row_keys import KEY, first_of_each, with_keys
from ballpark.llm.storage import stored

REGISTERS, MANTISSA = 384, 10
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                0x85EBCA77C2B2AE63, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0xD6E8FEB86659FD93,
                0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)
#: For each register the order in which an empty one looks for a value to borrow.
BORROW = np.argsort(np.random.default_rng(7).random((REGISTERS, REGISTERS)), axis=1).argsort(axis=1)
#: How far an estimate may lie below the similarity asked for: eight standard deviations.
DOUBT = 0.2
#: The most bits that tell which documents may be needed.
FILTER_BITS = 2**28


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * ODD[5]
    x = (x ^ (x >> np.uint64(33))) * ODD[6]
    return x ^ (x >> np.uint64(32))


def shingles(text: bytes, words: int) -> np.ndarray:
    """The sorted distinct 64-bit hashes of all runs of ``words`` words; A-Z count as
    lower case. A shorter text is one run, and one without words has none."""
    found = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    runs = max(min(1, len(found)), len(found) - words + 1)
    total = np.full(runs, min(words, len(found)), np.uint64)
    for i in range(min(words, len(found))):
        total = _mixed(total + hashes[i:i + runs] * ODD[i % len(ODD)])
    return np.unique(total)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The registers of a set that isn't empty. Registers without a value borrow one, by
    an order of their own, so that small sets fill the sketch as well."""
    bucket = ((hashes >> np.uint64(44)) * np.uint64(REGISTERS) >> np.uint64(20)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    rest, zeros = np.frexp((hashes[first] & np.uint64(2**44 - 1)).astype(float) + 1)
    values = (zeros << MANTISSA) + ((rest - 0.5) * 2 ** (MANTISSA + 1)).astype(np.int64)
    full = bucket[first]
    out = np.empty(REGISTERS, np.uint16)
    out[full] = values
    if len(full) < REGISTERS:
        empty = np.setdiff1d(np.arange(REGISTERS), full, assume_unique=True)
        out[empty] = values[BORROW[np.ix_(empty, full)].argmin(axis=1)]
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated Jaccard similarity of two sketches: the share of equal registers,
    less those of different values that happen to look the same. Given its leading
    zeros, a value has one of 2**10 mantissas; two have the same zeros in a third of
    all cases."""
    chance = 1 / (3 * 2**MANTISSA)
    return (float((a == b).mean()) - chance) / (1 - chance)


@F.arrow_udf(DoubleType())
def _estimate(one: pa.Array, two: pa.Array) -> pa.Array:
    return pa.array([likeness(np.frombuffer(a.as_py(), np.uint16), np.frombuffer(b.as_py(), np.uint16))
                     for a, b in zip(one, two, strict=True)], pa.float64())


def band_rows(percent: int) -> int:
    """The most registers for a band with which one similar pair in 100,000 is missed."""
    return max(r for r in range(1, 13) if (1 - (percent / 100) ** r) ** (REGISTERS // r) < 1e-5)


def _sketches(documents: DataFrame, words: int, least: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, sketches = [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py() or b"", words)
                sizes.append(len(found))
                keys.append(xxh3_128_digest(found.tobytes()) if len(found) else None)
                sketches.append(sketch(found).tobytes() if len(found) >= least else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(sketches, pa.binary())], ["doc_id", "n_shingles", "content", "sketch"])

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(rows, "doc_id long, n_shingles long, content binary, sketch binary"))


def _bands(sets: DataFrame, rows: int) -> DataFrame:
    """A row for each set and band: doc_id and the hash of the band's registers."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = REGISTERS // rows
        for batch in batches:
            for part in range(0, len(batch), 500):
                some = batch.slice(part, 500)
                values = np.frombuffer(b"".join(some.column(1).to_pylist()), np.uint16)
                values = values.reshape(-1, REGISTERS)[:, :bands * rows].reshape(-1, bands, rows)
                total = np.broadcast_to(np.arange(bands, dtype=np.uint64), values.shape[:2])
                for i in range(rows):
                    total = _mixed(total + values[:, :, i] * ODD[i % len(ODD)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(some.column(0).to_numpy(), bands)), pa.array(total.ravel().view(np.int64))],
                    ["doc_id", "band"])

    return sets.select("doc_id", "sketch").mapInArrow(keys, "doc_id long, band long")


def _compared(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``pairs`` (doc_id, center) with whether they are linked, the size of the document's
    set and unlike, the shingles that only one of the two has."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, center_set = None, None
        for batch in batches:
            for part in range(0, len(batch), 500):
                some, linked, sizes, unlike = batch.slice(part, 500), [], [], []
                for center, text, other_text in zip(
                        some.column(1).to_pylist(), some.column(2), some.column(3), strict=True):
                    if center != known:
                        known, center_set = center, shingles(other_text.as_py(), words)
                    found = shingles(text.as_py(), words)
                    apart = np.setxor1d(found, center_set, assume_unique=True)
                    linked.append(_slack(len(apart), len(found) + len(center_set), percent) <= 0)
                    sizes.append(len(found))
                    unlike.append(apart.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), some.column(1), pa.array(linked, pa.bool_()), pa.array(sizes, pa.int64()),
                     pa.array(unlike, pa.list_(pa.int64()))], ["doc_id", "center", "linked", "size", "unlike"])

    return (pairs.join(texts, "doc_id").join(texts.toDF("center", "center_text"), "center")
            .select("doc_id", "center", "text", "center_text").sortWithinPartitions("center")
            .mapInArrow(compare, "doc_id long, center long, linked boolean, size long, unlike array<long>"))


def _slack(unlike, size, percent: int):
    """By how much ``unlike`` shingles are too many for a similarity of ``percent`` hundredths.
    Two sets are similar if this isn't positive for all that only one of them has and the sum
    of their sizes. For two that differ from a third set, add up both and take off
    2 * (100 + percent) for each difference that they share."""
    return unlike * (100 + percent) - size * (100 - percent)


def _other_links(compared: DataFrame, groups: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Links (doc_id, other) between documents with the same center that ``groups`` doesn't
    join yet, enough of them to join all that are similar."""
    own = groups.select(F.col("node").alias("doc_id"), F.col("component").alias("own"))
    members = (compared.select("doc_id", "center", "size", "unlike").join(own, "doc_id", "left")
               .withColumn("own", F.coalesce("own", "doc_id")))
    split = (members.groupBy("center").agg(F.count("*").alias("members"), F.min("own").alias("a"), F.max("own").alias("b"))
             .where("a != b").select("center", "members"))
    members = stored(members.join(split, "center"), "members")

    # From here on a set is what it has or lacks against most members of its center.
    held = stored(members.select("center", "members", F.explode("unlike").alias("shingle"))
                  .groupBy("center", "shingle").agg(F.count("*").alias("n"), F.first("members").alias("members")), "held")
    usual = held.where("2 * n > members").groupBy("center").agg(F.collect_list("shingle").alias("usual"))
    usual_or_none = F.coalesce("usual", F.array().cast("array<long>"))
    members = (members.join(usual, "center", "left")
               .withColumn("unlike", F.concat(F.array_except("unlike", usual_or_none),
                                              F.array_except(usual_or_none, "unlike")))
               .select("center", "doc_id", "own", "size", "unlike",
                       _slack(F.size("unlike"), F.col("size"), percent).alias("slack")))
    # The most usual member is similar to all whose slack makes up for its own.
    nearest = members.groupBy("center").agg(F.min(F.struct("slack", "doc_id", "own")).alias("nearest"))
    members = stored(members.join(nearest, "center").withColumn("joined", F.col("slack") + F.col("nearest.slack") <= 0)
                     .withColumn("own", F.when(F.col("joined"), F.col("nearest.own")).otherwise(F.col("own")))
                     .withColumn("outside", F.col("own") != F.col("nearest.own")), "differences")

    # Sharing more differences than the smaller set has is impossible, so partners have some slack, too.
    each = 2 * (100 + percent)
    least = F.greatest(F.when(F.col("outside"), F.col("nearest.slack")).otherwise(-F.col("nearest.slack")),
                       F.col("slack") - F.floor(F.col("size") * 100 / percent + 1) * 2 * (100 - percent))
    rarest_first = Window.partitionBy("center", "doc_id").orderBy("rarity", "shingle")
    listed = (members.join(members.where("outside").select("center").distinct(), "center", "left_semi")
              .select("center", "doc_id", "own", "outside", "slack", least.alias("least"),
                      F.size("unlike").alias("differences"), F.explode("unlike").alias("shingle"))
              .join(held.select("center", "shingle", F.least("n", F.col("members") - F.col("n")).alias("rarity")),
                    ["center", "shingle"])
              .withColumn("rest", F.col("differences") + 1 - F.row_number().over(rarest_first))
              .where(F.col("rest") * each >= F.col("slack") + F.col("least"))
              .select("center", "shingle", "doc_id", "own", "outside", "slack", "rest"))
    listed = stored(listed, "listed")
    others = listed.toDF("center", "shingle", "other", "other_own", "other_outside", "other_slack", "other_rest")
    # If this is the first difference that two share, they have no more in common than the rest of either.
    met = (listed.where("outside").join(others, ["center", "shingle"])
           .where((F.col("own") != F.col("other_own")) & (~F.col("other_outside") | (F.col("doc_id") < F.col("other")))
                  & (F.least("rest", "other_rest") * each >= F.col("slack") + F.col("other_slack")))
           .select("center", "doc_id", "other").distinct())
    met = (stored(met, "met").join(sketches, "doc_id").join(sketches.toDF("other", "other_sketch"), "other")
           .where(_estimate("sketch", "other_sketch") >= percent / 100 - DOUBT).select("center", "doc_id", "other"))
    one = members.select("center", "doc_id", "slack", "unlike")
    similar = (met.join(one, ["center", "doc_id"])
               .join(one.toDF("center", "other", "other_slack", "other_unlike"), ["center", "other"])
               .where(F.size(F.array_intersect("unlike", "other_unlike")) * each >= F.col("slack") + F.col("other_slack")))
    return (similar.select("doc_id", "other")
            .unionByName(members.where("joined").select("doc_id", F.col("nearest.doc_id").alias("other"))))


def _perhaps_in(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` without most of those whose doc_id isn't among ``ids``. A bit for each hash value tells
    which may be, so that the others aren't shuffled. The bits take FILTER_BITS / 8 bytes at most."""
    count = ids.count()
    bits = min(FILTER_BITS, 2 ** max(15, (16 * count).bit_length()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(bits)) + 1
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    known = ids.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    return (rows.withColumn("_bucket", bucket).join(F.broadcast(known), "_bucket")
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*rows.columns))


def similar_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """For each row of ``documents`` (doc_id, which is unique, and text) n_shingles, the
    size of its set of ``words``-word shingles, and component_id, the smallest doc_id
    that links lead to. Two documents are linked if their sets have a Jaccard similarity
    of at least ``percent`` hundredths. Texts that are null or have no words are linked
    with nothing."""
    # Smaller sets are only similar if they are equal, and equal sets are one from here on.
    rows = stored(_sketches(documents, words, -(-100 // (100 - percent)) - 1), "sketches")
    sets = (rows.where("content is not null").groupBy("content")
            .agg(F.min(F.struct("doc_id", "sketch")).alias("first")))
    firsts = sets.select("first.*").where("sketch is not null")

    bands = stored(_bands(firsts, band_rows(percent)), "bands")
    met = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    met = stored(bands.join(met, "band"), "meetings")
    weight = met.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    centers = (met.join(weight, "doc_id").groupBy("band")
               .agg(F.max(F.struct("weight", -F.col("doc_id"))).alias("most"))
               .select("band", (-F.col("most.col2")).alias("center")))
    pairs = stored(met.join(centers, "band").where("doc_id != center").select("doc_id", "center").distinct(),
                   "pairs")
    needed = stored(pairs.select(F.explode(F.array("doc_id", "center")).alias("doc_id")).distinct(), "needed")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    texts = stored(_perhaps_in(texts, needed).join(needed, "doc_id"), "similar")
    compared = stored(_compared(pairs, texts, words, percent), "compared")
    links = compared.where("linked").select("doc_id", F.col("center").alias("other"))
    groups = components(links)
    groups = components(links.unionByName(_other_links(compared, groups, rows.select("doc_id", "sketch"), percent)))

    named = (sets.select("content", F.col("first.doc_id").alias("node")).join(groups, "node", "left")
             .select("content", F.coalesce("component", "node").alias("component")))
    return (rows.select("doc_id", "n_shingles", "content").join(named, "content", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` without all but one of each group of near duplicates, the one with the
    smallest doc_id. Ids may be null or repeat."""
    rows = with_keys(documents)
    groups = (similar_groups(rows.select(F.col(KEY).alias("doc_id"), "text"))
              .select(F.col("doc_id").alias(KEY), F.col("component_id").alias("group")))
    return first_of_each(rows, groups).select(*documents.columns)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with similar sets of three-word shingles (0.85): doc_id,
    n_shingles, component_id and kept, whether it is the first of its group."""
    groups = similar_groups(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
