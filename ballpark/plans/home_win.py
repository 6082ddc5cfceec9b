"""Home-win classifiers: fitting one for each of several seasons, scoring, saving and loading.

A model learns from the games of all seasons before its own. It carries the names of its
features and the means and deviations that standardise them, so that a saved model needs
nothing else. Scoring is a distributed transform over Arrow batches.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballpark.operators.classifiers import (
    BoostedTrees,
    LogisticWeights,
    fit_boosted,
    fit_logistic,
    standardised,
    training_rows,
)
from ballpark.sources import write_table

#: 400 trees of depth 3, learning rate 0.03, and 0.9 of the rows and features for each tree.
BOOST = {"trees": 400, "depth": 3, "rate": 0.03, "row_share": 0.9, "column_share": 0.9, "seed": 42}
LOGISTIC_C = 1.0
KINDS = {"logistic": LogisticWeights, "boosted": BoostedTrees}


@dataclass
class HomeWinModel:
    """A fitted classifier with its feature names and the scaler of its training rows."""
    kind: str
    features: list[str]
    means: list[float]
    deviations: list[float]
    model: LogisticWeights | BoostedTrees
    meta: dict = field(default_factory=dict)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Of a home win, for rows of feature values."""
        margins = self.model.margins(standardised(rows, np.array(self.means), np.array(self.deviations)))
        return 1 / (1 + np.exp(-margins))

    def probability(self, df: DataFrame, out: str = "prob") -> DataFrame:
        """``df`` plus the probability that the home side wins. Features that ``df`` lacks, and null
        ones, count as 0."""
        return df.withColumn(out, season_probability({0: self}, F.lit(0), feature_array(df, self.features)))

    def save(self, spark: SparkSession, path: str) -> str:
        """Write the model to ``path``, replacing an earlier version."""
        parts = {"kind": self.kind, "features": self.features, "means": list(self.means),
                 "deviations": list(self.deviations), "model": self.model.parts(), "meta": self.meta}
        write_table(spark.createDataFrame([(json.dumps(parts),)], "model string").coalesce(1), path)
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> HomeWinModel:
        """The model saved at ``path``; fails if there is none."""
        parts = json.loads(spark.read.schema("model string").parquet(path).first()["model"])
        return cls(parts["kind"], parts["features"], parts["means"], parts["deviations"],
                   KINDS[parts["kind"]].of(parts["model"]), parts["meta"])


def feature_array(df: DataFrame, features: list[str]) -> Column:
    """The features in order, 0 where one is missing."""
    zero = F.lit(0.0)
    return F.array(*[F.coalesce(F.col(f"`{f}`").cast("double"), zero) if f in df.columns else zero
                     for f in features])


def season_probability(models: dict[int, HomeWinModel], season: Column, features: Column) -> Column:
    """The probability of a home win by the model of each row's season; null where there is none."""
    @F.pandas_udf("double")
    def probability(seasons: pd.Series, rows: pd.Series) -> pd.Series:
        out = np.full(len(rows), np.nan)
        for key in seasons.dropna().unique():
            if key in models:
                some = np.flatnonzero(seasons == key)
                out[some] = models[key].probabilities(np.stack(rows.iloc[some].to_list()))
        return pd.Series(out).astype(object).where(~np.isnan(out), None)

    return probability(season, features)


def fit_seasons(games: DataFrame, features: list[str], seasons: list[int],
                kinds: tuple[str, ...] = ("logistic", "boosted"), **boost) -> dict[str, dict[int, HomeWinModel]]:
    """For each kind and each of ``seasons`` a model trained on the ``games`` (features, yearID and
    home_win) of all earlier seasons. All models of a kind grow together, so that many seasons take as
    many passes over the games as one."""
    rows = training_rows(games, features, "home_win", "yearID", seasons)
    fits = {"logistic": lambda: fit_logistic(rows, LOGISTIC_C), "boosted": lambda: fit_boosted(rows, **{**BOOST, **boost})}
    found = {}
    for kind in kinds:
        found[kind] = {season: HomeWinModel(kind, list(features), means.tolist(), deviations.tolist(), model)
                       for season, means, deviations, model in zip(seasons, rows.means, rows.deviations, fits[kind](),
                                                                   strict=True)}
    rows.blocks.unpersist()
    return found
