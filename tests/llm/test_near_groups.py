"""Near-duplicate groups against a comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import random

import pytest

from ballpark.llm import near_dedup


def _edited(words: list[str], share: float, draw: random.Random) -> list[str]:
    return [f"new{draw.randrange(10**6)}" if draw.random() < share else word for word in words]


def _brute_force(texts: dict[int, str], words: int, percent: int) -> dict[int, int]:
    def shingles(text: str) -> set[tuple[str, ...]]:
        found = text.lower().split()
        return {tuple(found[i:i + words]) for i in range(max(min(1, len(found)), len(found) - words + 1))}

    sets = {key: shingles(text) for key, text in texts.items()}
    group = {key: key for key in texts}

    def first(key: int) -> int:
        while group[key] != key:
            key = group[key]
        return key

    keys = sorted(texts)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                one, two = sorted((first(a), first(b)))
                group[two] = one
    return {key: first(key) for key in keys}


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_large_groups_equal_brute_force(spark, words, percent):
    """Copies of one text with few to many changes, some of which share a changed part and
    link only among themselves, beside chains, exact copies, short texts and unrelated ones."""
    draw = random.Random(words)
    base = [f"word{draw.randrange(3000)}" for _ in range(150)]
    variants = [_edited(base, 0.12, draw) for _ in range(6)]
    texts = [_edited(base, share, draw) for share in (0.005, 0.02, 0.03, 0.05) for _ in range(70)]
    texts += [_edited(variant, 0.015, draw) for variant in variants for _ in range(12)]
    chain = base
    for _ in range(40):
        chain = _edited(chain, 0.02, draw)
        texts.append(chain)
    texts += [[f"word{draw.randrange(3000)}" for _ in range(draw.randrange(1, 90))] for _ in range(80)]
    texts += texts[::25] + [["one"], ["One"], []]
    rows = dict(enumerate(map(" ".join, texts)))
    found = near_dedup.similar_groups(spark.createDataFrame(list(rows.items()), "doc_id long, text string").repartition(4),
                                      words, percent)
    assert {row.doc_id: row.component_id for row in found.collect()} == _brute_force(rows, words, percent)


def test_rows_that_are_not_needed_are_left_out_before_the_join(spark):
    rows = spark.range(-3000, 60_000).toDF("doc_id")
    needed = rows.where("doc_id % 30 = 0")
    left = near_dedup._perhaps_in(rows, needed)
    assert left.join(needed, "doc_id").count() == needed.count()
    assert left.count() < 2 * needed.count() + rows.count() / 10
    assert near_dedup._perhaps_in(rows, needed.limit(0)).count() == 0
