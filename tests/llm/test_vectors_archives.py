"""Vector search against all scores, archives against their pages, and suffix arrays and
components against plain versions. All rows are made up for the tests."""

import hashlib
import random

from ballpark.llm import components, suffix_array, vector_search, warc


def test_nearest_is_exact(spark):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(8)]) for i in range(300)]
    rows[7] = (7, rows[6][1])
    odd = [(300, None), (301, [None] * 8), (302, [float("nan")] * 8), (303, [float("inf")] * 8)]
    vectors = vector_search.whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    whole = {row.vec_id: row.vector for row in vectors.collect()}
    assert len(whole) == 300
    found = vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=5).collect()
    expected = set()
    for query in range(0, 300, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v, strict=True)), i)
                        for i, v in whole.items() if i != query)
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    assert {tuple(row) for row in found} == expected
    assert vector_search.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_archive_round_trip(spark, tmp_path):
    same = "<p>é</p>" * 200
    pages = [(1, "http://a.example/", same), (2, None, same), (3, "u", same), (4, "u", "short"), (5, "u", "short"),
             (6, "u", None), (7, "u", "\r\n\r\n" * 400)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    for folder in ("one", "two"):
        manifest = warc.write_archive(table, str(tmp_path / folder), file_bytes=100, shard_bytes=3000)
        found = {row.page_id: row for row in warc.read_archive(manifest, str(tmp_path / folder)).collect()}
    assert {i: row.refers_to for i, row in found.items()} == {1: 3, 2: 3, 3: None, 4: None, 5: None, 6: None, 7: None}
    for i, _, html in pages:
        payload = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert found[i].record_type == ("revisit" if i < 3 else "response")
        assert i < 3 or bytes(found[i].payload) == payload
    files = [sorted((tmp_path / folder).glob("*.gz")) for folder in ("one", "two")]
    assert len(files[0]) > 1
    assert [(f.name, f.read_bytes()) for f in files[0]] == [(f.name, f.read_bytes()) for f in files[1]]


def test_suffix_arrays_match_sorting():
    rng = random.Random(2)
    for _ in range(1000):
        text = [rng.randint(1, rng.choice([1, 2, 8])) for _ in range(rng.randint(0, 25))]
        assert suffix_array.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(row.node, row.component) for row in found} == (
        {(i, 10) for i in range(11, 41)} | {(i, 100) for i in range(101, 130)})
