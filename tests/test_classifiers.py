"""Logistic regression and boosted trees for several limits at once. Rows are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ballpark.operators import classifiers
from ballpark.plans.home_win import HomeWinModel, fit_seasons

FEATURES = ["a", "b", "fixed"]


@pytest.fixture(scope="module")
def rows(spark):
    table = spark.range(4000).select(
        (F.col("id") % 4 + 2000).alias("yearID"), F.randn(1).alias("a"), (F.randn(2) * 9 + 70).alias("b"),
        F.lit(0.1).alias("fixed"), F.rand(3).alias("draw"), F.lit(None).cast("string").alias("notes"))
    inside = (F.col("a") > 0) == (F.col("b") > 70)  # no line tells these apart
    return table.withColumn("home_win", (F.col("draw") < F.when(inside, 0.9).otherwise(0.1)).cast("int"))


def test_moments_of_blocks_add_up_to_those_of_all_rows():
    rng = np.random.default_rng(3)
    x, y, period = rng.normal(50, 2, (500, 3)), rng.integers(0, 2, 500).astype(float), rng.integers(2000, 2003, 500)
    blocks = [(x[some], y[some], period[some], None) for some in (slice(0, 7), slice(7, 300), slice(300, None))]
    moments = [*classifiers._moments(iter(blocks[:2])), *classifiers._moments(iter(blocks[2:]))]
    some = period < 2002
    n, label, mean, variance = classifiers._pooled([row for year, row in moments if year < 2002])
    assert (n, label) == (some.sum(), pytest.approx(y[some].mean()))
    assert mean == pytest.approx(x[some].mean(0)) and variance == pytest.approx(x[some].var(0))


def test_logistic_weights_are_the_optimum(rows):
    data = classifiers.training_rows(rows.withColumn("home_win", (F.col("draw") < 1 / (1 + F.exp(-F.col("a")))).cast("int")),
                                     FEATURES, "home_win", "yearID", [2001, 2003])
    models = classifiers.fit_logistic(data, 0.5)
    blocks = data.blocks.collect()
    x, y, period = (np.concatenate([block[i] for block in blocks]) for i in range(3))
    for i, (limit, model) in enumerate(zip(data.limits, models, strict=True)):
        some = period < limit
        z = (x[some] - x[some].mean(0)) / np.where(np.arange(3) == 2, 1, x[some].std(0))
        z[:, 2] = 0
        assert classifiers.standardised(x[some], data.means[i], data.deviations[i]) == pytest.approx(z, abs=1e-9)
        error = 1 / (1 + np.exp(-model.margins(z))) - y[some]
        assert model.weights + 0.5 * z.T @ error == pytest.approx(0, abs=1e-6)
        assert error.sum() == pytest.approx(0, abs=1e-6)
        assert model.weights[0] > 0.7 and model.weights[2] == 0


def test_each_season_learns_from_earlier_ones_alone(rows):
    fitted = fit_seasons(rows, FEATURES, [2001, 2003], trees=12, rate=0.3)
    changed = rows.withColumn("home_win", F.when(F.col("yearID") >= 2001, 1 - F.col("home_win")).otherwise(F.col("home_win")))
    other = fit_seasons(changed, FEATURES, [2001, 2003], trees=12, rate=0.3)
    x = np.array([[a, b, 0.1] for a in (-1, 1) for b in (60, 80)])
    for kind in fitted:
        assert fitted[kind][2001].probabilities(x) == pytest.approx(other[kind][2001].probabilities(x), abs=1e-9)
        assert np.abs(fitted[kind][2003].probabilities(x) - other[kind][2003].probabilities(x)).max() > 0.02
    assert fitted["boosted"][2003].probabilities(x).round().tolist() == [1, 0, 0, 1]


def test_trees_do_not_depend_on_how_rows_are_spread(rows, monkeypatch):
    one = fit_seasons(rows, FEATURES, [2003], ("boosted",), trees=12)["boosted"][2003]
    monkeypatch.setattr(classifiers, "FEWEST_ROWS", 500)
    monkeypatch.setattr(classifiers, "REFRESH", 5)
    two = fit_seasons(rows.repartition(7), FEATURES, [2003], ("boosted",), trees=12)["boosted"][2003]
    assert np.array_equal(one.model.features, two.model.features)
    assert one.model.leaves == pytest.approx(two.model.leaves, abs=1e-12)


def test_trees_do_not_depend_on_rounding(rows):
    nudged = rows.withColumn("b", F.col("b") * (1 + (F.col("draw") - 0.5) * 1e-14))
    one, two = (fit_seasons(table, FEATURES, [2003], ("boosted",), trees=12)["boosted"][2003] for table in (rows, nudged))
    assert np.array_equal(one.model.features, two.model.features)
    assert one.model.leaves == pytest.approx(two.model.leaves, abs=1e-12)


def test_sums_by_bin_match_those_of_each_row(monkeypatch):
    monkeypatch.setattr(classifiers, "ROWS_OF_CODE", 8)
    rng = np.random.default_rng(5)
    team = rng.integers(0, 20, 3000)
    rows = np.c_[team % 7, team % 3, rng.normal(size=(3000, 3)), np.ones(3000), team * 0.5]
    labels, periods, keys = rng.integers(0, 2, 3000).astype(float), rng.integers(0, 4, 3000), rng.integers(0, 2**62, 3000)
    borders = [np.unique(np.quantile(column, np.linspace(0, 1, 9)[1:-1])) for column in rows.T]
    parts = [tuple(x[some] for x in (rows, labels, periods, keys)) for some in (slice(0, 900), slice(900, None))]
    [block] = classifiers._binned(borders, 8, [2, 4], np.array([0.1, -0.2]), iter(parts))
    assert 1 < len(block[0]) < rows.shape[1]
    features, cuts = np.array([[3, 0, 6], [1, 2, 4]]), np.array([[2.0, 3, np.inf], [0, 5, 1]])
    found = classifiers._histograms([], features, cuts, 0, 1.0, 8, block) * classifiers.STEP
    bins = np.stack([np.searchsorted(border, column) for border, column in zip(borders, rows.T)], 1)
    for model, (limit, start) in enumerate([(2, 0.1), (4, -0.2)]):
        expected = np.zeros((2, 4, 7, 8))
        p = 1 / (1 + np.exp(-start))
        for row, label in zip(bins[periods < limit], labels[periods < limit]):
            first = int(row[features[model, 0]] > cuts[model, 0])
            node = 2 * first + int(row[features[model, 1 + first]] > cuts[model, 1 + first])
            expected[0, node, np.arange(7), row] += p - label
            expected[1, node, np.arange(7), row] += p * (1 - p)
        assert found[model].reshape(expected.shape) == pytest.approx(expected, abs=0.01)


def test_features_of_two_teams_share_a_code():
    rng = np.random.default_rng(7)
    home, away = rng.integers(0, 30, (2, 20_000))
    teams = rng.normal(size=(30, 6))
    rows = np.c_[teams[home], teams[away], teams[home] - teams[away]]
    labels, keys = rng.integers(0, 2, len(rows)).astype(float), rng.integers(0, 2**62, len(rows))
    borders = [np.quantile(column, np.linspace(0, 1, 17)[1:-1]) for column in rows.T]
    [block] = classifiers._binned(borders, 16, [1], np.zeros(1), iter([(rows, labels, np.zeros(len(rows), int), keys)]))
    assert len(block[0]) == 1
    found = classifiers._histograms([], np.array([[13]]), np.array([[6.0]]), 0, 1.0, 16, block)[0] * classifiers.STEP
    right = np.searchsorted(borders[13], rows[:, 13]) > 6
    for feature, column in enumerate(rows.T):
        for node, some in enumerate((~right, right)):
            sums = np.bincount(np.searchsorted(borders[feature], column[some]), 0.5 - labels[some], 16)
            assert found[0, node].reshape(-1, 16)[feature] == pytest.approx(sums, abs=0.01)


def test_saved_models_give_the_same_probabilities(spark, rows, scratch):
    for kind, by_season in fit_seasons(rows, FEATURES, [2003], trees=5).items():
        model = by_season[2003]
        again = HomeWinModel.load(spark, model.save(spark, f"{scratch}/models/{kind}"))
        both = again.probability(model.probability(rows.select("a", "b", "yearID"), "one"), "two")
        assert both.where("one between 0 and 1 and abs(one - two) < 1e-9").count() == 4000
        assert again.probability(rows.limit(0)).count() == 0


def test_no_earlier_rows_is_an_error(rows):
    with pytest.raises(ValueError, match="no training rows before 2000"):
        classifiers.training_rows(rows, FEATURES, "home_win", "yearID", [2000])
