"""The text operators against plain versions, on small tables made up for the tests."""

import hashlib
import os
import re

import pytest
import tiktoken

from ballpark.llm import exact_dedup, licenses, mixing, near_dedup, personal_data, substring_dedup, tokenizer, toxicity

SCHEMA = "doc_id long, text string, source string, copy int, digest string, n long"
PASSAGE = " ".join(f"word{i}" for i in range(40))
TEXTS = [None, "", " \n", "one", "One", "one two", PASSAGE, PASSAGE, PASSAGE + " end", "x " + PASSAGE + "\t",
         PASSAGE.upper(), "ab" * 300, "é日本 🎉 " * 50, "don't  stop\n\n now", "long " * 30_000, "o n e"]


@pytest.fixture(scope="module")
def documents(spark):
    """Odd texts, with columns whose names the operators use themselves."""
    rows = [(i, text, [None, "a", "b"][i % 3], 1, "d", 7) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_groups(documents, nothing):
    groups = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    expected = {(i, min(group)[1], len(group), hashlib.sha256(key.encode()).hexdigest())
                for key, group in groups.items() for _, i in group}
    assert {tuple(row) for row in exact_dedup.exact_groups(documents).collect()} == expected
    assert exact_dedup.distinct_texts(documents).count() == len(groups)
    assert exact_dedup.exact_groups(nothing).count() == 0


def test_rows_without_own_ids(spark):
    def texts(table):
        return sorted(row.text for row in table.collect())

    plain = [" ".join(f"{name}{i}" for i in range(30)) for name in "abcdef"]
    ids = [None, None, 1, 1, 2, 3]
    rows = spark.createDataFrame(
        [(i, text, "s", 5) for i, text in zip(ids, plain, strict=True)] * 3,
        "doc_id long, text string, source string, copy int")
    once = exact_dedup.distinct_texts(rows)
    assert texts(once) == plain
    assert texts(near_dedup.one_of_each(rows)) == plain
    assert texts(near_dedup.one_of_each(once)) == plain
    mix = mixing.repeated(once)
    assert set(texts(mix)) == set(plain) and mix.count() == 9  # one and a half times as many words
    assert {row.copy for row in mix.collect()} == {5}


def test_trie_hands_on_its_largest_subtree():
    trie = exact_dedup.PatriciaTrie()
    for text in (b"", b"abc", b"abd", b"ab", b"xyz", b"abc"):
        trie.record(text, lambda: [0])[0] += 1
    assert dict(trie.take(trie.largest())) == {b"abc": [2], b"abd": [1], b"ab": [1]}
    assert dict(trie.take()) == {b"": [1], b"xyz": [1]}


def test_similar_groups(documents, nothing):
    found = {row.doc_id: (row.n_shingles, row.component_id)
             for row in near_dedup.similar_groups(documents, words=3, percent=85).collect()}
    assert [found[i] for i in range(6)] == [(0, 0), (0, 1), (0, 2), (1, 3), (1, 3), (1, 5)]
    assert [found[i] for i in range(6, 11)] == [(38, 6), (38, 6), (39, 6), (39, 6), (38, 6)]
    assert near_dedup.similar_groups(nothing).count() == 0


def test_estimate_is_close():
    words = [b"w%d" % i for i in range(1000)]
    a, b = (near_dedup.shingles(b" ".join(x), 1) for x in (words[:900], words[100:]))
    assert abs(near_dedup.likeness(near_dedup.sketch(a), near_dedup.sketch(b)) - 0.8) < 0.1


def test_fragments_without_common_strings():
    core = bytes(range(60))
    unlike = [b"a" * 40 + core + b"b" * 20, b"c" * 40 + core + b"d" * 20]
    assert list(substring_dedup._candidates(unlike)) == []
    alike = [b"a" * 20 + core * 2, b"c" * 10 + core * 2]
    assert list(substring_dedup._candidates(alike)) == [(0, 20, 140), (1, 10, 130)]


def test_repeats_are_cut(documents, nothing):
    seen, expected = set(), set()
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        cover = bytearray(len(data))
        for at in range(len(data) - 99):
            part = data[at:at + 100]
            if part in seen:
                cover[at:at + 100] = b"\1" * 100
            seen.add(part)
        kept = bytes(byte for byte, gone in zip(data, cover, strict=True) if not gone)
        expected.add((i, len(data), sum(cover), len(re.findall(b"\1+", cover)), kept))
    rows = substring_dedup.without_repeats(documents).collect()
    assert {(*row[:4], bytes(row.kept)) for row in rows} == expected
    assert substring_dedup.without_repeats(nothing).count() == 0


def test_tokens(documents, nothing):
    lines = tokenizer.rank_lines()
    plain = tiktoken.Encoding("plain", pat_str=tokenizer.SPLIT, mergeable_ranks=tokenizer.read_ranks(lines),
                              special_tokens={})
    rows = (tokenizer.tokenized(documents, lines)
            .select("doc_id", "ids", tokenizer.decoded("ids", lines).alias("back")).collect())
    for row in rows:
        assert row.ids == plain.encode_ordinary(TEXTS[row.doc_id] or "")
        assert row.back == (TEXTS[row.doc_id] or "")
    assert tokenizer.tokenized(nothing, lines).count() == 0


def test_mix_reaches_targets(spark, nothing):
    rows = [(i, "w " * (i % 7), ["b", "a", None, "c"][min(i % 9, 3)]) for i in range(3000)]
    mix = mixing.mixed(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted((row.doc_id, row.size) for row in mix) == [(i, i % 7) for i in range(3000)]
    sizes = {name: sum(i % 7 for i, _, s in rows if s == name) for name in ("a", "b", "c", None)}
    assert {row.source_size for row in mix} == set(sizes.values())
    for target in {row.target for row in mix}:
        taken = sum(row.size * row.copies for row in mix if row.target == target)
        sources = len({row.source_size for row in mix if row.target == target})
        assert abs(taken - target * sources) <= 6 * sources
    assert sum({row.source_size: row.target for row in mix}.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert mixing.mixed(nothing).count() == 0


def test_license_notices(spark, nothing):
    texts = ["Hello.\nReleased under the MIT License.", "Licensed under the Apache License, version 2.0", "under", None]
    found = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {(row.doc_id, row.license) for row in found.collect()} == {(0, "MIT"), (1, "Apache-2.0")}
    assert licenses.license_notices(nothing).count() == 0


def test_license_notices_among_other_text(spark):
    mit = next(text for name, text in licenses.TEMPLATES if name == "MIT" and len(text) > 100).split()
    bsd = {name: max((text for n, text in licenses.TEMPLATES if n == name), key=len)
           for name in ("BSD-2-Clause", "BSD-3-Clause")}
    comment = "\n".join([" * " + " ".join(mit[i:i + 9]) for i in range(0, len(mit), 9)])
    cases = [
        ("Released under the MIT License. See LICENSE for details.", {("MIT", 1)}),
        ("This project is licensed under the MIT License - see the LICENSE file for details.", {("MIT", 1)}),
        ("/*\n * Copyright (c) the authors\n *\n" + comment + "\n *\n * The above notice stays.\n */", {("MIT", 1)}),
        ("Copyright the authors. " + bsd["BSD-2-Clause"] + " And more.", {("BSD-2-Clause", 1)}),
        ("Copyright the authors. " + bsd["BSD-3-Clause"] + " And more.", {("BSD-3-Clause", 1)}),
        ("Released under the MIT License. Licensed under the Apache License, Version 2.0. Thanks.",
         {("MIT", 1), ("Apache-2.0", 1)}),
        ("Released under the MIT License.\nText.\n\nReleased under the MIT License.", {("MIT", 2)}),
        ("The licence of a driver is not a notice, nor is the General Public.", set())]
    table = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = licenses.license_notices(table).collect()
    for i, (_, expected) in enumerate(cases):
        assert {(row.license, row.notices) for row in found if row.doc_id == i} == expected, i


def test_personal_data(spark, nothing):
    # All addresses and numbers are made up for the test.
    texts = [None, "", "a.b@c.example and 1.2.3.4, 1.2.3.400", "4111 1111 1111 1111 or +1 (248) 555-0159", "a@b@c.de"]
    model = personal_data.SegmentModel()
    found = personal_data.find_personal_data(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    assert {row.doc_id: row.base for row in found} == {
        0: [], 1: [], 2: ["email:0:13", "ip:18:25"], 3: ["card:0:19", "phone:23:40"], 4: ["email:2:8"]}
    assert personal_data.find_personal_data(nothing, model).count() == 0


def test_personal_data_counts_by_kind(spark, tmp_path):
    # All addresses and numbers are made up for the test. An id occurs twice, once without a text.
    rows = [(1, "a@b.example, c@d.example and 1.2.3.4"), (1, None), (2, "4111 1111 1111 1111 or +1 (248) 555-0159"),
            (3, "1.2.3." + "0" * 5000)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = personal_data.personal_data(spark, str(tmp_path)).collect()
    assert sorted((row.doc_id, row.n_email, row.n_ip, row.n_card, row.n_phone) for row in found) == [
        (1, 0, 0, 0, 0), (1, 2, 1, 0, 0), (2, 0, 0, 1, 1), (3, 0, 1, 0, 0)]
    spans = {row.base_sha256 for row in found if row.doc_id == 2}
    assert spans == {hashlib.sha256(b"card:0:19,phone:23:40").hexdigest()}


def test_segment_model_learns_a_form_and_its_ends():
    model, text = personal_data.SegmentModel(), "call 555 0199 2024"  # a made-up number
    words = next(personal_data.islands(text))
    for _ in range(50):
        model.learn(text, words, {(3, 5, 13)}, 0.3)
    assert model.best(text, words) == [(3, 5, 13)]


def test_toxicity_on_held_out_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.score_documents(spark, folder).where("held_out").join(labels, "doc_id").collect()
    hits = [row.predicted for row in scored if row.toxic == 1]
    alarms = [row.predicted for row in scored if row.toxic == 0]
    assert sum(hits) / len(hits) > 0.85 and sum(alarms) / len(alarms) < 0.03


def test_toxicity_without_labels(documents, nothing):
    model = toxicity.fit(documents, nothing.selectExpr("doc_id", "copy as toxic"))
    assert all(0 <= score <= 1 for score in model.score([None, "", "text"]))
