"""Conversation repair and hard negatives against brute force, and fingerprints of changed texts.
All rows are made up for the tests."""

import hashlib
import itertools
import random
import re

from ballpark.llm import conversation_repair, hard_negatives, term_fingerprints


def plain_repair(rows):
    """Cheapest audit and repaired turns by trying every edit of every row."""
    best, seen = {("", 0): (0, "", ())}, set()

    def inserted(states):
        for _ in range(4):
            for (last, _), (cost, audit, out) in list(states.items()):
                new, role = ("a", "assistant") if last == "u" else ("u", "user")
                option = cost + 5, audit + "I", (*out, role + ":")
                states[new, 0] = min(states.get((new, 0), option), option)
        return states

    best = inserted(best)
    for role, text in rows:
        blank, again = not text.strip(" \t\n\x0b\x0c\r"), (role, text) in seen
        cut = text.rstrip(" \t\n\x0b\x0c\r")[-1:] not in tuple(".!?")
        seen.add((role, text))
        new = {}
        for (last, _), (cost, audit, out) in best.items():
            options = [(last, (cost + 2, audit + "D", out))]
            if not blank and not again:
                for letter, name in (("K", role), ("R", "user"), ("R", "assistant")):
                    if last + name[:1] in ("s", "u", "su", "ua", "au"):
                        options.append((name[:1], (cost + (letter == "R") + 5 * cut, audit + letter,
                                                   (*out, f"{name}:{text}"))))
            for state, option in options:
                new[state, 0] = min(new.get((state, 0), option), option)
        best = inserted(new)
    return min(best[state, 0] for state in ("", "a") if (state, 0) in best)


def conversations(seed, count, most):
    rng = random.Random(seed)
    for conv_id in range(count):
        yield conv_id, [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool", " "]),
                         rng.choice(["Yes.", "No!", "So", " ", "", "Why? ", *(f"Text {i}." for i in range(40))]))
                        for _ in range(rng.randint(1, most))]


def test_repairs_match_brute_force(spark):
    made = dict(conversations(1, 400, 12))
    table = [(i, turn, role, text, "x") for i, rows in made.items() for turn, (role, text) in enumerate(rows)]
    frame = spark.createDataFrame(table, "conv_id long, turn int, role string, text string, edit string").repartition(3)
    found = {row.conv_id: row for row in conversation_repair.audited(frame).collect()}
    assert len(found) == len(made)
    for i, rows in made.items():
        cost, audit, out = plain_repair(rows)
        assert (found[i].cost, found[i].audit) == (cost, audit), rows
        assert found[i].repaired_sha256 == hashlib.sha256("\n".join(out).encode()).hexdigest()


def test_long_conversations_leave_memory_early_and_hashes_may_collide(monkeypatch):
    def audit(rows):
        return list(conversation_repair.repairs((1, None, role, text) for role, text in rows))

    made = [rows for _, rows in conversations(2, 60, 60)]
    expected = [audit(rows) for rows in made]
    monkeypatch.setattr(conversation_repair, "UNDECIDED", 3)
    assert [audit(rows) for rows in made] == expected
    monkeypatch.setattr(conversation_repair, "MODULUS", 2)
    assert [audit(rows) for rows in made] == expected


def test_repair_of_odd_rows(spark):
    rows = [(None, None, None, None), (1, None, "user", "Hi."), (1, 4, "assistant", "Yo."), (1, 4, "assistant", "Yo."),
            (1, 7, "user", "A" * 200_000)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    empty, one = sorted(conversation_repair.audited(frame).collect(), key=lambda row: row.conv_id is not None)
    assert (empty.blank, empty.gaps, empty.cost, empty.audit) == (1, 0, 2, "D")
    assert (one.gaps, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 1, 1, 1, 4, "KKDD")
    assert conversation_repair.audited(frame.limit(0)).count() == 0


def test_hard_negatives_match_brute_force(spark):
    rng = random.Random(3)
    vectors = {i: [rng.randint(-40, 90) for _ in range(rng.choice([11, 11, 10]))] for i in range(300)}
    vectors[8] = vectors[9] = vectors[10]
    labels = {i: rng.choice([0, 0, 1, 2]) for i in vectors}
    rows = [(i, labels[i], vectors[i], 1) for i in vectors] + [(5, labels[5], vectors[5], 2), (900, None, [1], 1),
                                                               (901, 1, None, 1), (None, 1, [1], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>, anchor long")
    expected = set()
    for anchor in range(0, 300, 10):
        scored = sorted((-sum(a * b for a, b in zip(vectors[anchor], vectors[i])), i) for i in vectors if i != anchor)
        for bar, positive in [(-s, i) for s, i in scored if labels[i] == labels[anchor]][:3]:
            near = [(-s, i) for s, i in scored if labels[i] != labels[anchor] and 30 * bar <= -100 * s <= 90 * bar][:4]
            expected |= {(anchor, positive, rank, i, bar, s) for rank, (s, i) in enumerate(near, 1)}
    found = hard_negatives.hard_negatives(frame, "vec_id % 10 = 0", positives=3, negatives=4).collect()
    assert len(found) == len(expected)
    assert {tuple(row) for row in found} == expected
    assert hard_negatives.hard_negatives(frame.limit(0), "vec_id % 10 = 0").count() == 0
    huge = [-2**40, 2**40 - 1, 0, -1]
    planes = hard_negatives.bit_planes(hard_negatives.np.array([huge, [1, 1, 1, 1]]))
    assert hard_negatives.scores(hard_negatives.np.array([3, -5, 7, 9]), planes).tolist() == [
        3 * huge[0] - 5 * huge[1] - 9, 14]


def test_whole_numbers_leave_out_odd_vectors(spark):
    odd = [[0.5, -0.01], None, [None], [float("nan")], [float("inf")], []]
    frame = spark.createDataFrame([(row,) for row in odd], "embedding array<float>")
    found = [row[0] for row in frame.select(hard_negatives.whole_numbers("embedding", 256)).collect()]
    assert found == [[128, -3], None, None, None, None, []]


def test_fingerprints_tell_changed_from_other_texts(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(30_000)]
    texts = [" ".join(["the", *rng.choices(words, k=rng.choice([40, 400]))]) for _ in range(200)]
    edited = [" ".join(text.split()[:-len(text.split()) // 5]) for text in texts]
    odd = ["", None, "...", "the", "İ ß ſ", "x " * 50_000]
    rows = [(i, text, change, 0) for i, (text, change) in enumerate(zip(texts + odd, edited + odd, strict=True))]
    frame = spark.createDataFrame(rows, "doc_id long, text string, edited string, part long").repartition(5)
    fingerprint = term_fingerprints.fingerprinter(frame)
    table = frame.select("doc_id", fingerprint("text").alias("one"), fingerprint("edited").alias("two"))
    found = {row.doc_id: row for row in table.select(
        "*", term_fingerprints.likeness(table.one, table.two).alias("near")).collect()}
    assert all(found[i].near > 0.4 for i in range(200))
    assert all(found[i].near == 1 for i in range(200, len(rows)))
    pairs = spark.createDataFrame([(found[i].one, found[i + 1].one) for i in range(199)], "a string, b string")
    assert max(row[0] for row in pairs.select(term_fingerprints.likeness(pairs.a, pairs.b)).collect()) < 0.3
    again = term_fingerprints.fingerprinter(frame.repartition(2))
    assert {row.doc_id: row.one for row in frame.select("doc_id", again("text").alias("one")).collect()} == {
        i: row.one for i, row in found.items()}
    assert term_fingerprints.fingerprinter(frame.limit(0)) is not None


def test_document_frequencies_set_the_band(spark):
    texts = [(f"always word{i % 10} once{i}",) for i in range(1000)]
    telling = term_fingerprints.telling_counters(spark.createDataFrame(texts, "text string"), least=0.05, most=0.2)
    kept = {term: bool(telling[int(term_fingerprints.term_hashes(term)[0]) % term_fingerprints.COUNTERS])
            for term in itertools.chain(["always", "once7"], (f"word{i}" for i in range(10)))}
    assert kept == {term: bool(re.match("word", term)) for term in kept}
