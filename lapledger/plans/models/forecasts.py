"""Forecasting models trained on earlier years and applied to later ones.

To avoid data leakage, every feature is known before the race starts: a result is only used from
the following day onward.
"""

from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger import scratch
from lapledger.functions import all_not_null
from lapledger.operators.joins import join_lookup
from lapledger.operators.timelines import compute_trailing_means
from lapledger.plans import facts
from lapledger.plans.facts import ENTRY_KEY
from lapledger.plans.laps.pace import compute_qualifying_gaps
from lapledger.sources.tables import Source, read_tables

FIRST_FORECAST_YEAR = 2010
PODIUM_PLACES = 3

ROUTINE_STOP_LIMIT_SECONDS = 60
TYPICAL_STOP_SECONDS = 25.0

_RECENT_RACE_DAYS = 20
_SHRINKAGE = 3
_REG_PARAM = 0.001


def podium_forecast(
    spark: SparkSession, source: Source, first_year: int = FIRST_FORECAST_YEAR
) -> DataFrame:
    """Predict each entrant's probability of a top-three finish from ``first_year`` onward.

    Fits a logistic regression on grid position, field size, qualifying gap, and recent driver and
    team podium rates. ``podium`` is the ground-truth label, included for evaluation. If the
    training data lacks either class, the forecast falls back to a baseline using only field size.
    """
    podium = F.col("podium")
    is_training = (F.col("year") < first_year) & all_not_null(podium)
    entries = scratch.snapshot(
        _build_entry_features(
            *read_tables(spark, source, "results", "races", "qualifying")
        ),
        n_podiums=F.count_if(is_training & podium),
        n_others=F.count_if(is_training & ~podium),
    )
    probability = F.col("chance")
    if all(entries.figures.values()):
        grid_position = F.when(F.col("grid") >= 1, F.col("grid"))
        features = {
            "log_slot": F.log(grid_position),
            "near_front": 1 / grid_position,
            "no_slot": grid_position.isNull(),
            "log_chance": F.log("chance"),
            "off_pace": F.sqrt("off_pace"),
            "no_lap": F.col("off_pace").isNull(),
            "driver_form": F.col("driver_form"),
            "team_form": F.col("team_form"),
        }
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=_REG_PARAM, tol=0.01
        )
        log_odds = _fit_linear_predictor(
            estimator, entries.rows.filter(is_training), podium, features
        )
        probability = 1 / (1 + F.exp(-log_odds))
    forecast_entries = entries.rows.filter(F.col("year") >= first_year)
    return forecast_entries.select(
        "result_id", *ENTRY_KEY, podium, probability.alias("probability")
    )


def _build_entry_features(
    results: DataFrame, races: DataFrame, qualifying: DataFrame
) -> DataFrame:
    """Build each result's baseline podium probability (``chance``), form and pace features."""
    base_rate = F.least(PODIUM_PLACES / F.count("*"), F.lit(1.0)).alias("chance")
    race_base_rates = races.filter(all_not_null("year")).join(
        results.groupBy("race_id").agg(base_rate), "race_id"
    )
    entries = join_lookup(results, race_base_rates, ["race_id"]).select(
        *(
            "result_id",
            *ENTRY_KEY,
            "constructor_id",
            "year",
            "race_date",
            "grid",
            "chance",
        ),
        facts.is_podium(facts.position()).alias("podium"),
    )
    residual = F.col("podium").cast("double") - F.col("chance")
    driver_form = _compute_recent_means(
        entries, "driver_id", _SHRINKAGE, driver_form=residual
    )
    team_form = _compute_recent_means(
        entries, "constructor_id", _SHRINKAGE, team_form=residual
    )
    relative_gap = F.try_divide("gap_ms", "best_ms").alias("off_pace")
    return (
        entries.join(driver_form, ["driver_id", "race_date"], "left")
        .join(team_form, ["constructor_id", "race_date"], "left")
        .join(
            compute_qualifying_gaps(qualifying).select(*ENTRY_KEY, relative_gap),
            ENTRY_KEY,
            "left",
        )
    )


def pit_time_forecast(
    spark: SparkSession, source: Source, first_year: int = FIRST_FORECAST_YEAR
) -> DataFrame:
    """Predict each entrant's routine pit stop duration from ``first_year`` onward.

    Fits a linear regression on the circuit's historical pit times and their age, the year, and
    the team's recent pit times relative to the field. If there is no training data, the forecast
    falls back to the circuit's trailing mean.
    """
    is_training = F.col("year") < first_year
    entries = scratch.snapshot(
        _build_pit_features(
            *read_tables(spark, source, "pit_stops", "races", "results")
        ),
        n_training=F.count_if(is_training),
    )
    raw_prediction = F.coalesce("circuit_seconds", F.lit(TYPICAL_STOP_SECONDS))
    if entries.figures["n_training"]:
        year = F.col("year").cast("double")
        is_new_circuit = F.col("circuit_seconds").isNull()
        features = {
            "circuit_seconds": F.col("circuit_seconds"),
            "years_since": year - F.col("circuit_year"),
            "new_circuit": is_new_circuit,
            "year_if_new": F.when(is_new_circuit, year - first_year),
            "team_edge": F.col("team_edge"),
        }
        estimator = GeneralizedLinearRegression(regParam=_REG_PARAM)
        raw_prediction = _fit_linear_predictor(
            estimator,
            entries.rows.filter(is_training),
            F.col("actual_seconds"),
            features,
        )
    prediction = F.least(
        F.greatest(raw_prediction, F.lit(1.0)), F.lit(ROUTINE_STOP_LIMIT_SECONDS - 1.0)
    )
    forecast_entries = entries.rows.filter(~is_training)
    return forecast_entries.select(
        *ENTRY_KEY, "actual_seconds", prediction.alias("predicted_seconds")
    )


def _build_pit_features(
    pit_stops: DataFrame, races: DataFrame, results: DataFrame
) -> DataFrame:
    """Return each entry's mean routine stop duration with trailing circuit and team features."""
    actual = F.col("actual_seconds")
    entries = scratch.materialize(
        facts.get_timed_stops(pit_stops.filter(all_not_null(*ENTRY_KEY)))
        .filter(F.col("ms") < ROUTINE_STOP_LIMIT_SECONDS * 1000)
        .groupBy(ENTRY_KEY)
        .agg(facts.mean_seconds().alias("actual_seconds"))
        .join(facts.starts(results), ENTRY_KEY, "left")
        .join(races.filter(all_not_null("year")), "race_id")
        .select(*ENTRY_KEY, "constructor_id", "circuit_id", "year", "race_date", actual)
    )
    with_race_mean = join_lookup(
        entries, entries.groupBy("race_id").agg(F.avg(actual).alias("par")), ["race_id"]
    )
    team_features = _compute_recent_means(
        with_race_mean, "constructor_id", _SHRINKAGE, team_edge=actual - F.col("par")
    )
    circuit_features = _compute_recent_means(
        entries, "circuit_id", 0, circuit_seconds=actual, circuit_year=F.col("year")
    )
    with_team_features = entries.join(
        team_features, ["constructor_id", "race_date"], "left"
    )
    return with_team_features.join(
        circuit_features, ["circuit_id", "race_date"], "left"
    )


def _compute_recent_means(
    df: DataFrame, key: str, shrinkage: float, **values: Column
) -> DataFrame:
    return compute_trailing_means(
        df, key, "race_date", _RECENT_RACE_DAYS, shrinkage, **values
    )


def _fit_linear_predictor(
    estimator: Estimator,
    train_df: DataFrame,
    label: Column,
    features: Mapping[str, Column],
) -> Column:
    """Fit a linear model and return its linear predictor as a Column. Null features become 0."""
    feature_cols = [
        F.coalesce(value.cast("double"), F.lit(0.0)) for value in features.values()
    ]
    labeled_df = train_df.select(label.cast("double"), *feature_cols).toDF(
        "label", *features
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = estimator.fit(assembler.transform(labeled_df))
    terms = zip(model.coefficients.toArray().tolist(), feature_cols, strict=True)
    return sum((weight * feature for weight, feature in terms), F.lit(model.intercept))
