"""Scoring of newly published games with a stored home-win model.

The model is stored with its scaler and feature names, beside the team profiles that its features
come from. Each batch of new schedule rows is checked and scored by itself, and both results go to
the partition of that batch. A batch that runs again after a stop replaces its own partition, so no
game is lost or repeated, however the rows come in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballpark.plans.home_win import HomeWinModel
from ballpark.plans.models import forecast_features, reference_year, season_context, trained
from ballpark.plans.schedule import schedule_quarantine, valid_schedule
from ballpark.session import new_run_dir
from ballpark.sources import write_table
from ballpark.sources.schemas import SCHEDULE

SCORED = "date date, homeTeam string, awayTeam string, pred_home_win_prob double, batch_id long"


def store_forecaster(spark: SparkSession, data_dir: str, path: str) -> str:
    """Train the boosted model and store it with the profiles of the last season."""
    context = season_context(spark, data_dir)
    model, year = trained(spark, data_dir, "boosted"), reference_year(context.profile)
    model.meta |= {"ref_year": year, "profile_columns": context.profile_model.profile_columns()}
    write_table(context.profile.where(F.col("yearID") == year), f"{path}/profile")
    return model.save(spark, f"{path}/model")


def score_schedule(model: HomeWinModel, profile: DataFrame, schedule: DataFrame) -> DataFrame:
    """The valid rows of ``schedule`` with the model's probability of a home win."""
    features = forecast_features(valid_schedule(schedule), profile, model.meta["profile_columns"],
                                 model.meta["ref_year"], model.features)
    return model.probability(features, "pred_home_win_prob").select("date", "homeTeam", "awayTeam", "pred_home_win_prob")


def schedule_scoring_stream(spark: SparkSession, source: str, model_path: str, target: str, checkpoint: str,
                            max_files: int | None = None) -> DataFrame:
    """Score all rows of the schedule files ``source`` (a path or pattern) that no earlier run with this
    ``checkpoint`` has seen, append them to ``target/games`` and invalid ones with a reason to
    ``target/quarantine``. Returns all scored games. Fails if no model is stored at ``model_path``."""
    model = HomeWinModel.load(spark, f"{model_path}/model")
    profile = spark.read.parquet(f"{model_path}/profile")

    def write(batch: DataFrame, batch_id: int) -> None:
        for name, rows in (("games", score_schedule(model, profile, batch)), ("quarantine", schedule_quarantine(batch))):
            write_table(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{target}/{name}", ["batch_id"])

    reader = spark.readStream.schema(SCHEDULE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    query = (reader.parquet(source).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(SCORED).parquet(f"{target}/games").drop("batch_id")


def schedule_scoring_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    run = out_dir or new_run_dir(spark, "schedule_scoring")
    store_forecaster(spark, data_dir, f"{run}/forecaster")
    return schedule_scoring_stream(spark, f"{data_dir}/schedule*.parquet", f"{run}/forecaster", f"{run}/scored",
                                   f"{run}/checkpoint")
