"""Similar players against all distances, and what pregame forecasts may depend on.
The rows of the first two tests are made up."""

import random

import numpy as np
import pytest

from ballpark.plans import similar
from ballpark.plans.rankings import career_rankings_job


def check_neighbours(found, points, k):
    lists = {}
    for key, place, other, distance in found:
        lists.setdefault(key, []).append((place, other, distance))
    assert set(lists) == (set(points) if len(points) > 1 else set())
    for key, rows in lists.items():
        rows.sort()
        own = points[key]
        gap = lambda other: sum((a - b) ** 2 for a, b in zip(own, points[other])) ** 0.5
        expected = sorted(gap(other) for other in points if other != key)[:k]
        assert [place for place, _, _ in rows] == list(range(1, len(expected) + 1))
        assert len({other for _, other, _ in rows} - {key}) == len(rows)
        assert [distance for _, _, distance in rows] == pytest.approx(expected, abs=1e-9)
        assert [gap(other) for _, other, _ in rows] == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("count", [0, 1, 4, 900])
def test_nearest_players_are_exact(spark, monkeypatch, count):
    monkeypatch.setattr(similar, "BOX_POINTS", 40)
    rng = random.Random(count)
    points = {f"p{i}": (0.0, 0.0, 0.0) if i % 3 == 0 else (rng.choice([0.0, rng.gauss(0, 1)]), rng.random(), 9 * rng.random())
              for i in range(count)}
    rows = [(key, *xyz, 1) for key, xyz in points.items()]
    table = spark.createDataFrame(rows, "playerID string, a double, b double, c double, place int")
    check_neighbours(similar.nearest_players(table, "playerID", ["a", "b", "c"], k=5).collect(), points, 5)


def test_boxes_divide_points_that_share_their_highest_score():
    rng = np.random.default_rng(1)
    points = rng.random((4000, 3))
    points[rng.random(4000) < 0.7, 1] = 2.0
    sizes = np.bincount(similar.Boxes(points, 40).of(points))
    assert sizes.max() < 300


def test_similar_careers_match_all_distances(spark, sf0001):
    careers = career_rankings_job(spark, sf0001).select("playerID", *similar.SCORES).collect()
    check_neighbours(similar.similar_players_job(spark, sf0001).collect(), {row[0]: tuple(row)[1:] for row in careers}, 10)
