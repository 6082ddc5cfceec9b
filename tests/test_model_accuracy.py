"""Accuracy of both home-win models."""

from ballpark.plans import home_win, models


def test_both_models_share_their_training_rows(spark, sf0001, monkeypatch):
    prepared = []

    def training_rows(*args):
        prepared.append(args)
        return original(*args)

    original = home_win.training_rows
    monkeypatch.setattr(home_win, "training_rows", training_rows)
    monkeypatch.setitem(home_win.BOOST, "trees", 2)
    monkeypatch.setattr(models, "_CONTEXTS", {})
    found = {row.model: row for row in models.model_accuracy_job(spark, sf0001).collect()}
    assert set(found) == {"baseline", "logistic", "boosted"}
    assert len({row.test_rows for row in found.values()}) == 1
    assert len(prepared) == 1
