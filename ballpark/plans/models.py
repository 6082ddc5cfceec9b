"""Home-win models: the game feature table, logistic regression and boosted
trees trained on earlier seasons, test-season scores and the next-season
forecast with everything derived from it.

Features per game: the home and away team-season profiles (cluster id,
distances, one-hot columns), their difference, a constant bias, both teams'
rolling form, and the weather columns. Classifiers standardise features with
the mean and population deviation of the training rows. Only statistics,
coefficients and trees reach the driver; scoring is a distributed transform.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballpark.plans.games import ROLL, WEATHER, game_weather, paired_from_log, weather_latest
from ballpark.plans.home_win import HomeWinModel, feature_array, fit_seasons, season_probability
from ballpark.plans.profiles import ProfileModel, team_profile
from ballpark.plans.roster import roster_war_unsorted, top_player_lists, top_players
from ballpark.plans.schedule import load_valid_schedule, numbered_teams, ordered_pairs, team_list
from ballpark.plans.splits import SplitError, temporal_split
from ballpark.plans.teams import team_features
from ballpark.plans.war import latest_war, player_war
from ballpark.session import output_dir
from ballpark.sources import Tables, stored, write_table

ID_COLUMNS = ["gid", "date", "yearID", "homeTeam", "awayTeam", "homeScore", "awayScore"]


def profile_feature_names(profile_cols: list[str]) -> list[str]:
    return ([f"home_{c}" for c in profile_cols] + [f"away_{c}" for c in profile_cols]
            + [f"diff_{c}" for c in profile_cols] + ["bias"])


def feature_names(profile_cols: list[str], weather_cols: list[str]) -> list[str]:
    return (profile_feature_names(profile_cols) + [f"home_{c}" for c in ROLL]
            + [f"away_{c}" for c in ROLL] + list(weather_cols))


def attach_profiles(games: DataFrame, profile: DataFrame, profile_cols: list[str],
                     keys_home: list, keys_away: list) -> DataFrame:
    """Join the home and away profile rows (zeros when absent) and add the
    differences and the bias."""
    def side(p, team_key):
        return profile.select(F.col("teamID").alias(team_key), *[
            F.col(k).alias(a) for k, a in p], *[F.col(c).cast("double").alias(f"{team_key}__{c}")
                                                for c in profile_cols])
    h = side([(k, a) for k, a in keys_home], "homeTeam")
    a = side([(k, a) for k, a in keys_away], "awayTeam")
    g = (games.join(h, ["homeTeam", *[a_ for _, a_ in keys_home]], "left")
              .join(a, ["awayTeam", *[a_ for _, a_ in keys_away]], "left"))
    cols = []
    for c in profile_cols:
        hc = F.coalesce(F.col(f"homeTeam__{c}"), F.lit(0.0))
        ac = F.coalesce(F.col(f"awayTeam__{c}"), F.lit(0.0))
        cols += [hc.alias(f"home_{c}"), ac.alias(f"away_{c}"), (hc - ac).alias(f"diff_{c}")]
    keep = [c for c in games.columns]
    return g.select(*keep, *cols, F.lit(1.0).alias("bias"))


def game_features(weather_games: DataFrame, profile: DataFrame,
                  profile_cols: list[str]) -> DataFrame:
    """One row per paired game with the same-season profiles of both teams,
    the label ``home_win`` and every model feature as its own column."""
    g = attach_profiles(weather_games, profile, profile_cols,
                         [("yearID", "yearID")], [("yearID", "yearID")])
    g = g.withColumn("home_win", (F.col("homeScore") > F.col("awayScore")).cast("int"))
    weather = [c for c in WEATHER if c in weather_games.columns]
    return g.select(*ID_COLUMNS, *profile_feature_names(profile_cols),
                    *[f"home_{c}" for c in ROLL], *[f"away_{c}" for c in ROLL],
                    *weather, "home_win")


def accuracy(model: HomeWinModel, df: DataFrame) -> DataFrame:
    """Rows and accuracy of (probability >= 0.5) against home_win, per split."""
    s = model.probability(df)
    right = ((F.col("prob") >= 0.5).cast("int") == F.col("home_win")).cast("double")
    return s.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.avg(right).alias("accuracy"))


# The season context: profile, game features and both models of one data folder, built once for
# as long as the folder's files stay as they are.

@dataclass
class SeasonModels:
    profile: DataFrame
    profile_model: ProfileModel
    tables: Tables
    features: list[str]
    models: dict[str, HomeWinModel] = field(default_factory=dict)

    @cached_property
    def _split_games(self) -> tuple[DataFrame, int | None]:
        t = self.tables
        weather = game_weather(paired_from_log(t.team_games), weather_latest(t.or_empty("game_info")))
        games = stored(game_features(weather, self.profile, self.profile_model.profile_columns()), "game_features")
        if games.select("yearID").distinct().count() > 1:
            return temporal_split(games)
        return games.withColumn("split", F.lit("test")), None  # features alone, as there is nothing to train on

    @property
    def games(self) -> DataFrame:
        """The game features with their split. They are built when a job first needs them: forecast features
        come from the profiles alone."""
        return self._split_games[0]

    @property
    def test_year(self) -> int | None:
        return self._split_games[1]


_CONTEXTS: dict[tuple[str, str], tuple[int, SeasonModels]] = {}


def _version(spark: SparkSession, data_dir: str) -> int:
    """A number that changes when a file of the folder does. Only the files' names, sizes and times
    are read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(data_dir))
    return files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0]


def season_context(spark: SparkSession, data_dir: str) -> SeasonModels:
    key, version = (spark.sparkContext.applicationId, data_dir.rstrip("/")), _version(spark, data_dir)
    if key in _CONTEXTS and _CONTEXTS[key][0] == version:
        return _CONTEXTS[key][1]
    t = Tables(spark, data_dir)
    feats = team_features(t.people, t.batting, t.pitching, t.fielding, t.optional("appearances"))
    profile, pmodel = team_profile(feats)
    profile = stored(profile, "team_profile")
    ctx = SeasonModels(profile, pmodel, t, feature_names(pmodel.profile_columns(), WEATHER))
    _CONTEXTS[key] = version, ctx
    return ctx


def train(spark: SparkSession, data_dir: str, kinds: tuple[str, ...]) -> dict[str, HomeWinModel]:
    """The models of the test season, trained on all earlier ones. Kinds that are trained together share
    their training rows."""
    ctx = season_context(spark, data_dir)
    if ctx.test_year is None:
        raise SplitError("a model needs two seasons of games")
    missing = tuple(kind for kind in kinds if kind not in ctx.models)
    if missing:
        fitted = fit_seasons(ctx.games, ctx.features, [ctx.test_year], missing)
        ctx.models |= {kind: by_season[ctx.test_year] for kind, by_season in fitted.items()}
    return ctx.models


def trained(spark: SparkSession, data_dir: str, kind: str) -> HomeWinModel:
    return train(spark, data_dir, (kind,))[kind]


def forecast_features(valid: DataFrame, profile: DataFrame, profile_cols: list[str],
                      ref_year: int, features: list[str]) -> DataFrame:
    """Valid schedule rows with the reference season's profiles of both
    teams (matched on team only, zeros when absent) aligned to ``features``;
    rolling and weather features are 0."""
    ref = profile.filter(F.col("yearID") == ref_year).drop("yearID")
    g = attach_profiles(valid, ref, profile_cols, [], [])
    g = g.withColumn("pred_year", F.year("date")).withColumn("ref_year", F.lit(ref_year))
    cols = [F.col(f) if f in g.columns else F.lit(0.0).alias(f) for f in features]
    return g.select("date", "homeTeam", "awayTeam", "pred_year", "ref_year", *cols)


def reference_year(profile: DataFrame) -> int:
    y = profile.agg(F.max("yearID")).first()[0]
    if y is None:
        raise SplitError("team profile has no rows")
    return int(y)


# Jobs -------------------------------------------------------------------------

def game_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return season_context(spark, data_dir).games.drop("split")


def _accuracy_job(spark, data_dir, kind, out_dir=None) -> DataFrame:
    ctx = season_context(spark, data_dir)
    m = trained(spark, data_dir, kind)
    m.save(spark, f"{out_dir or output_dir(spark, 'home_win_' + kind, data_dir)}/{kind}")
    acc = accuracy(m, ctx.games)
    return acc.select("split", "rows", "accuracy")


def home_win_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save (model, scaler and feature names) and report accuracy per split."""
    return _accuracy_job(spark, data_dir, "logistic")


def home_win_boosted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _accuracy_job(spark, data_dir, "boosted")


def model_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = season_context(spark, data_dir)
    test = ctx.games.filter(F.col("split") == "test")
    base = test.agg(F.count(F.lit(1)).alias("test_rows"),
                    F.avg("home_win").alias("p")).select(
        F.lit("baseline").alias("model"), "test_rows",
        F.greatest("p", 1 - F.col("p")).alias("accuracy"))
    parts, kinds = [base], ("logistic", "boosted")
    models = train(spark, data_dir, kinds)
    for kind in kinds:
        a = accuracy(models[kind], test)
        parts.append(a.select(F.lit(kind).alias("model"), F.col("rows").alias("test_rows"),
                              "accuracy"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def test_season_predictions_job(spark: SparkSession, data_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Score the last season with the boosted model trained on earlier seasons
    and write the scored table."""
    ctx = season_context(spark, data_dir)
    m = trained(spark, data_dir, "boosted")
    test = ctx.games.filter(F.col("split") == "test")
    s = m.probability(test, "pred_home_win_prob")
    out = s.select(*ID_COLUMNS, *[f"home_{c}" for c in ROLL], *[f"away_{c}" for c in ROLL],
                   *[F.col(c) if c in s.columns else F.lit(None).cast("double").alias(c)
                     for c in ["temp", "wind", "windspeed", "humidity"]],
                   "pred_home_win_prob",
                   (F.col("pred_home_win_prob") * 100).alias("pred_home_win_pct"))
    path = f"{out_dir or output_dir(spark, 'test_season_predictions', data_dir)}/predictions"
    write_table(out, path)
    return spark.read.parquet(path)


def forecast_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = season_context(spark, data_dir)
    valid = load_valid_schedule(spark, data_dir)
    if valid is None:
        raise FileNotFoundError("no schedule")
    ref = reference_year(ctx.profile)
    return forecast_features(valid, ctx.profile, ctx.profile_model.profile_columns(), ref,
                             ctx.features)


FORECAST = ("date date, homeTeam string, awayTeam string, pred_year int, pred_home_win_prob double, "
            "pred_home_win_pct double")


def season_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast of every valid scheduled game; without rows when there is no schedule."""
    valid = load_valid_schedule(spark, data_dir)
    if valid is None:
        return spark.createDataFrame([], FORECAST)
    ctx = season_context(spark, data_dir)
    ref = reference_year(ctx.profile)
    ff = forecast_features(valid, ctx.profile, ctx.profile_model.profile_columns(), ref,
                           ctx.features)
    s = trained(spark, data_dir, "boosted").probability(ff, "pred_home_win_prob")
    return s.select("date", "homeTeam", "awayTeam", "pred_year", "pred_home_win_prob",
                    (F.col("pred_home_win_prob") * 100).alias("pred_home_win_pct"))


def season_forecast_job(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Forecast every valid scheduled game and write the table."""
    path = f"{out_dir or output_dir(spark, 'season_forecast', data_dir)}/forecast"
    write_table(season_forecast(spark, data_dir), path)
    return spark.read.schema(FORECAST).parquet(path)


def pairing_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability for every ordered pair of reference-season teams."""
    ctx = season_context(spark, data_dir)
    ref = reference_year(ctx.profile)
    numbered, n = numbered_teams(ctx.profile.filter(F.col("yearID") == ref))
    pairs = ordered_pairs(numbered, n).select("homeTeam", "awayTeam",
                                              F.lit(None).cast("date").alias("date"))
    ff = forecast_features(pairs, ctx.profile, ctx.profile_model.profile_columns(), ref,
                           ctx.features)
    s = trained(spark, data_dir, "boosted").probability(ff)
    return s.select("homeTeam", "awayTeam", "ref_year", "prob")


def _first_forecast(forecast: DataFrame) -> DataFrame:
    """Per (home, away): the probability of the earliest forecast row."""
    first = forecast.groupBy("homeTeam", "awayTeam").agg(
        F.min(F.struct("date", "pred_home_win_prob")).alias("_f"))
    return first.select("homeTeam", "awayTeam", F.col("_f.pred_home_win_prob").alias("probability"))


def answered(requests: DataFrame, forecast: DataFrame) -> DataFrame:
    """``requests`` (homeTeam, awayTeam) with found, whether the forecast has that pairing, and the
    probability of its earliest game."""
    first = _first_forecast(forecast).withColumn("found", F.lit(True))
    return requests.select("homeTeam", "awayTeam").join(first, ["homeTeam", "awayTeam"], "left").select(
        "homeTeam", "awayTeam", F.coalesce("found", F.lit(False)).alias("found"), "probability")


def matchup_lookup_job(spark: SparkSession, data_dir: str, requests: DataFrame | None = None) -> DataFrame:
    """``requests``, by default every ordered pair of scheduled teams, answered from the forecast."""
    fc = season_forecast(spark, data_dir)
    if requests is None:
        numbered, n = numbered_teams(team_list(fc))
        requests = ordered_pairs(numbered, n)
    return answered(requests, fc)


def matchup_cards_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      requests: DataFrame | None = None) -> DataFrame:
    """For each of ``requests``, by default every forecast pairing: the probability and both teams'
    top-10 lists. Writes the matchup table for lookup."""
    t = Tables(spark, data_dir)
    fc = season_forecast(spark, data_dir)
    first = answered(fc.select("homeTeam", "awayTeam").distinct() if requests is None else requests, fc)
    rw = roster_war_unsorted(t.roster, t.people, latest_war(player_war(t.batting, t.pitching)))
    lists = top_player_lists(top_players(rw))
    empty = F.array().cast(lists.schema["players"].dataType)
    h = lists.select(F.col("teamID").alias("homeTeam"), F.col("players").alias("home_players"))
    a = lists.select(F.col("teamID").alias("awayTeam"), F.col("players").alias("away_players"))
    cards = (first.join(h, "homeTeam", "left").join(a, "awayTeam", "left")
             .select("homeTeam", "awayTeam", "found", "probability",
                     F.coalesce("home_players", empty).alias("home_players"),
                     F.coalesce("away_players", empty).alias("away_players")))
    path = f"{out_dir or output_dir(spark, 'matchup_cards', data_dir)}/cards"
    write_table(cards, path)
    return spark.read.parquet(path)


def matchup_replies(cards: DataFrame, requests: DataFrame) -> DataFrame:
    """Each of ``requests`` (homeTeam, awayTeam) with found and reply, the JSON text of the matchup card
    or of an error."""
    record = F.to_json(F.struct("probability", "home_players", "away_players"), {"ignoreNullFields": "false"})
    known = cards.where("found").select("homeTeam", "awayTeam", record.alias("reply"))
    found = requests.select("homeTeam", "awayTeam").join(known, ["homeTeam", "awayTeam"], "left")
    return found.select("homeTeam", "awayTeam", F.col("reply").isNotNull().alias("found"),
                        F.coalesce("reply", F.lit('{"error": "Matchup not found"}')).alias("reply"))


def forecast_standings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fc = season_forecast(spark, data_dir)
    sides = (fc.select(F.col("homeTeam").alias("teamID"), F.col("pred_home_win_prob").alias("w"))
             .unionByName(fc.select(F.col("awayTeam").alias("teamID"),
                                    (1 - F.col("pred_home_win_prob")).alias("w"))))
    return sides.groupBy("teamID").agg(F.count(F.lit(1)).alias("games"),
                                       F.sum("w").alias("expected_wins"))


def profile_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    feats = team_features(t.people, t.batting, t.pitching, t.fielding, t.optional("appearances"))
    keys = feats.select("teamID", "yearID").distinct()
    paired = paired_from_log(t.team_games)
    h = keys.select(F.col("teamID").alias("homeTeam"), "yearID", F.lit(True).alias("home_found"))
    a = keys.select(F.col("teamID").alias("awayTeam"), "yearID", F.lit(True).alias("away_found"))
    j = paired.join(h, ["homeTeam", "yearID"], "left").join(a, ["awayTeam", "yearID"], "left")
    return j.select("gid", "yearID", "homeTeam", "awayTeam",
                    F.coalesce("home_found", F.lit(False)).alias("home_found"),
                    F.coalesce("away_found", F.lit(False)).alias("away_found"))


def cluster_matchup_home_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = season_context(spark, data_dir)
    t = Tables(spark, data_dir)
    paired = paired_from_log(t.team_games)
    p = ctx.profile.select("teamID", "yearID", "cluster_id")
    h = p.select(F.col("teamID").alias("homeTeam"), "yearID", F.col("cluster_id").alias("home_cluster"))
    a = p.select(F.col("teamID").alias("awayTeam"), "yearID", F.col("cluster_id").alias("away_cluster"))
    j = paired.join(h, ["homeTeam", "yearID"]).join(a, ["awayTeam", "yearID"])
    agg = j.groupBy("home_cluster", "away_cluster").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum((F.col("homeScore") > F.col("awayScore")).cast("long")).alias("home_wins"))
    return agg.withColumn("home_win_rate", F.col("home_wins") / F.col("games"))


def rolling_origin_backtest(games: DataFrame, features: list[str], **boost) -> DataFrame:
    """For each season after the first, the accuracy of both models trained on all earlier seasons,
    beside the season's majority baseline: yearID, model, rows and accuracy."""
    years = sorted(r[0] for r in games.select("yearID").distinct().collect())
    if len(years) < 2:
        raise SplitError("a backtest needs two seasons of games")
    fitted = fit_seasons(games, features, years[1:], **boost)
    x = games.filter(F.col("yearID") > years[0]).select("yearID", "home_win",
                                                        feature_array(games, features).alias("_x"))
    right = {kind: F.avg(((F.col(kind) >= 0.5).cast("int") == F.col("home_win")).cast("double"))
             for kind in fitted}
    scored = x.select("yearID", "home_win", *[season_probability(by_season, F.col("yearID"), F.col("_x")).alias(kind)
                                              for kind, by_season in fitted.items()])
    p = F.avg("home_win")
    seasons = scored.groupBy("yearID").agg(F.count(F.lit(1)).alias("rows"), F.greatest(p, 1 - p).alias("baseline"),
                                           *[share.alias(kind) for kind, share in right.items()])
    return seasons.unpivot(["yearID", "rows"], ["baseline", *fitted], "model", "accuracy").select(
        "yearID", "model", "rows", "accuracy")


def rolling_origin_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = season_context(spark, data_dir)
    return rolling_origin_backtest(ctx.games, ctx.features)
