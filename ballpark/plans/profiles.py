"""Team profiles: k-means clusters of standardised team-season features.

The team-season table has one row per team and season, so it stays small
however large the stint tables grow. MLlib k-means (k-means|| start, several
seeded restarts, the lowest cost kept) finds the clusters; a few Lloyd steps
written as DataFrame aggregates then make the result an exact fixed point:
every row sits in its nearest cluster and every centroid is the mean of its
rows. Clusters are numbered by sorted centroid so reruns agree.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballpark.operators import apply_zscore, population_stats
from ballpark.plans.teams import FEATURE_COLUMNS, TEAM_KEYS, team_features
from ballpark.session import output_dir
from ballpark.sources import Tables, stored, write_table


@dataclass
class ProfileModel:
    """Everything needed to profile a team-season again: the scaler
    statistics, the feature list, k and the centroids."""
    features: list[str]
    stats: dict[str, tuple[float, float]]
    centers: list[list[float]]

    @property
    def k(self) -> int:
        return len(self.centers)

    def profile_columns(self) -> list[str]:
        k = self.k
        return (["cluster_id", "cluster_dist_min", "cluster_dist_mean"]
                + [f"cluster_dist_{i}" for i in range(k)] + [f"cluster_oh_{i}" for i in range(k)])

    def save(self, spark: SparkSession, path: str) -> str:
        """Write scaler, centroids, feature list and k together under
        ``path`` (replacing an earlier version)."""
        scaler = spark.createDataFrame(
            [(i, c, float(m) if m is not None else None, float(s) if s is not None else None)
             for i, (c, (m, s)) in enumerate(self.stats.items())],
            "position int, feature string, mean double, sd double")
        write_table(scaler.coalesce(1), f"{path}/scaler")
        centers = spark.createDataFrame(
            [(i, [float(v) for v in c]) for i, c in enumerate(self.centers)],
            "cluster_id int, center array<double>")
        write_table(centers.coalesce(1), f"{path}/centers")
        meta = spark.createDataFrame([(json.dumps({"features": self.features, "k": self.k}),)],
                                     "meta string")
        write_table(meta.coalesce(1), f"{path}/meta")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ProfileModel":
        meta = json.loads(spark.read.parquet(f"{path}/meta").first()["meta"])
        sc = spark.read.parquet(f"{path}/scaler").orderBy("position").collect()
        ce = spark.read.parquet(f"{path}/centers").orderBy("cluster_id").collect()
        return cls(meta["features"], {r.feature: (r.mean, r.sd) for r in sc},
                   [list(r.center) for r in ce])


def _distances(centers: list[list[float]], features: list[str]) -> list[Column]:
    out = []
    for c in centers:
        sq = None
        for f, v in zip(features, c):
            d = F.col(f) - F.lit(float(v))
            sq = d * d if sq is None else sq + d * d
        out.append(F.sqrt(sq))
    return out


def _assign(df: DataFrame, centers, features) -> DataFrame:
    d = F.array(*_distances(centers, features))
    return df.withColumn("_d", d).withColumn(
        "cluster_id", (F.array_position("_d", F.array_min("_d")) - 1).cast("int"))


def _means(assigned: DataFrame, features, k, old):
    rows = assigned.groupBy("cluster_id").agg(*[F.avg(f).alias(f) for f in features]).collect()
    new = [list(c) for c in old]
    for r in rows:
        new[r["cluster_id"]] = [float(r[f]) for f in features]
    return new


def fit_profile(z: DataFrame, features: list[str], k_max: int = 8, seed: int = 42,
                restarts: int = 3, max_iter: int = 300):
    """Centroids for standardised rows ``z``: k = min(k_max, rows). Each is the mean of
    the rows nearest to it, up to rounding, which depends on the order of summing."""
    n = z.count()
    if n == 0:
        raise ValueError("no team-season rows to cluster")
    k = min(k_max, n)
    vec = VectorAssembler(inputCols=features, outputCol="features").transform(z).persist()
    if k == 1:
        row = z.agg(*[F.avg(f).alias(f) for f in features]).first()
        return [[float(row[f]) for f in features]]
    best = None
    for i in range(restarts):
        model = KMeans(k=k, seed=seed + i, maxIter=max_iter, tol=1e-6).fit(vec)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, [list(map(float, c)) for c in model.clusterCenters()])
    vec.unpersist()
    centers = best[1]
    moved = True
    while moved:
        new = _means(_assign(z, centers, features), features, len(centers), centers)
        moved = any(abs(a - b) > 1e-12 for one, two in zip(new, centers) for a, b in zip(one, two))
        centers = new
    return sorted(centers)


def profile_rows(z: DataFrame, model: ProfileModel, keep: list[str]) -> DataFrame:
    """Profile columns for standardised rows: nearest cluster (ties to the
    lower index), distance to every centroid, their minimum and mean, and
    one-hot cluster columns."""
    a = _assign(z, model.centers, model.features)
    k = model.k
    return a.select(
        *keep, "cluster_id", F.array_min("_d").alias("cluster_dist_min"),
        (F.aggregate("_d", F.lit(0.0), lambda acc, x: acc + x) / F.lit(float(k)))
        .alias("cluster_dist_mean"),
        *[F.col("_d")[i].alias(f"cluster_dist_{i}") for i in range(k)],
        *[(F.col("cluster_id") == i).cast("int").alias(f"cluster_oh_{i}") for i in range(k)])


def team_profile(features: DataFrame, k_max: int = 8, seed: int = 42,
                 restarts: int = 3) -> tuple[DataFrame, ProfileModel]:
    """Fit the profile model on all team-seasons and profile each of them."""
    features = stored(features, "team_features")
    stats = population_stats(features, FEATURE_COLUMNS)
    z = apply_zscore(features, stats, keep=TEAM_KEYS)
    centers = fit_profile(z, FEATURE_COLUMNS, k_max=k_max, seed=seed, restarts=restarts)
    model = ProfileModel(list(FEATURE_COLUMNS), stats, centers)
    return profile_rows(z, model, TEAM_KEYS), model


def team_profile_tables(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    feats = team_features(t.people, t.batting, t.pitching, t.fielding, t.optional("appearances"))
    return team_profile(feats)


def team_profile_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit, save the model (scaler, centroids, feature list, k) and write the
    profile table; returns the written table."""
    out_dir = out_dir or output_dir(spark, "team_profile", data_dir)
    profile, model = team_profile_tables(spark, data_dir)
    model.save(spark, f"{out_dir}/model")
    write_table(profile, f"{out_dir}/profile")
    return spark.read.parquet(f"{out_dir}/profile")
