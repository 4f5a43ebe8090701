"""Predict whether a flight will be late, as of its scheduled departure.

All features are point-in-time correct: they use only the schedule, the latest weather observation,
and the same aircraft's most recent completed flight.
"""

import logging
from dataclasses import dataclass
from datetime import timedelta
from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmarts.functions.columns import ColumnOrName, to_column
from flightmarts.functions.delays import is_late
from flightmarts.functions.times import (
    TimestampLike,
    hours,
    to_timestamp_column,
    minutes_between,
)
from flightmarts.operators.asof import asof_join
from flightmarts.operators.dedup import keep_first
from flightmarts.storage.files import Journal, new_run_id
from flightmarts.storage.scratch import truncate_lineage

log = logging.getLogger(__name__)

HOLDOUT_DAYS = 7
WEATHER_MAX_AGE = timedelta(hours=3)

NUM_HASHED_FEATURES = 1 << 14
MAX_ITERATIONS = 20
PRIOR_PRECISION = 10


def features(fact_flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Build point-in-time features and the ``was_late`` label for each scheduled flight."""
    flights = fact_flights.where(F.col("scheduled_departure").isNotNull())
    departures = flights.select(
        "flight_id",
        "scheduled_departure",
        "airline_icao",
        "departure_icao",
        "registration",
        is_late().alias("was_late"),
    )
    # Require arrival after scheduled departure, so a flight's delay cannot leak into its features.
    arrived = flights.where(
        "registration != '' AND actual_arrival > scheduled_departure"
    )
    arrivals = keep_first(arrived, ["registration", "actual_arrival"], ["flight_id"])
    with_inbound = asof_join(
        departures,
        arrivals.select(
            "registration", "actual_arrival", "arrival_icao", "delay_minutes"
        ),
        keys=("registration", "registration"),
        times=("scheduled_departure", "actual_arrival"),
        alias="inbound",
    )
    with_weather = asof_join(
        with_inbound,
        weather.select(
            "station_icao",
            "observed_at",
            "weather_condition",
            "wind_speed_ms",
            "visibility_m",
        ),
        keys=("departure_icao", "station_icao"),
        times=("scheduled_departure", "observed_at"),
        alias="weather",
        tolerance=WEATHER_MAX_AGE,
    )
    feature_columns = (
        F.coalesce(value.cast("string"), F.lit("unknown")).alias(name)
        for name, value in _build_categorical_features().items()
    )
    return with_weather.select(
        "flight_id", "scheduled_departure", "was_late", *feature_columns
    )


@dataclass(frozen=True)
class RiskModel:
    """The training base rate of late flights and, if both classes occur, a logistic regression."""

    late_share: float
    regression: LogisticRegressionModel | None

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        """Fit the model on the labelled rows returned by ``features``."""
        labelled = examples.dropna(subset="was_late").withColumn(
            "label", F.col("was_late").cast("double")
        )
        count, late_count = labelled.agg(F.count("*"), F.count_if("was_late")).first()
        if late_count in (0, count):
            log.warning(
                "%d of %d training flights were late, so the risk is constant",
                late_count,
                count,
            )
            return cls(late_count / count if count else 0.5, None)
        # L2 regularisation on unstandardised indicators shrinks rare categories towards the mean.
        estimator = LogisticRegression(
            maxIter=MAX_ITERATIONS,
            regParam=PRIOR_PRECISION / count,
            standardization=False,
        )
        return cls(late_count / count, estimator.fit(_hash_features(labelled)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model version saved under ``path``."""
        entry = Journal(spark, f"{path}/versions").latest()
        if entry is None:
            raise FileNotFoundError(f"no model has been saved to {path}")
        folder = entry["regression"]
        return cls(
            entry["late_share"],
            folder and LogisticRegressionModel.load(f"{path}/{folder}"),
        )

    def save(
        self, spark: SparkSession, path: str, errors: dict[str, float | None]
    ) -> None:
        """Save the model and its error metrics as a new version under ``path``."""
        folder = self.regression and f"regression-{new_run_id()}"
        if self.regression:
            self.regression.save(f"{path}/{folder}")
        entry = {"late_share": self.late_share, "regression": folder, **errors}
        Journal(spark, f"{path}/versions").append(entry)

    def score(self, flights: DataFrame) -> DataFrame:
        """Predict ``late_probability`` for each ``features`` row; unseen categories are allowed."""
        probability = F.lit(self.late_share)
        if self.regression:
            flights = self.regression.transform(_hash_features(flights))
            probability = vector_to_array(F.col("probability"))[1]
        return flights.select(
            "flight_id",
            "scheduled_departure",
            "was_late",
            probability.alias("late_probability"),
        )

    def errors(self, scored: DataFrame) -> dict[str, float | None]:
        """Compute the mean squared error of the model and of a constant base-rate baseline."""
        label = F.col("was_late").cast("double")
        return (
            scored.agg(
                F.count(label).alias("labelled_flights"),
                F.avg((F.col("late_probability") - label) ** 2).alias("model_error"),
                F.avg((self.late_share - label) ** 2).alias("baseline_error"),
            )
            .first()
            .asDict()
        )


def train_and_score(
    examples: DataFrame, now: TimestampLike, model_path: str
) -> DataFrame:
    """Train with the last week held out, score the holdout, and save the model and its metrics."""
    examples = truncate_lineage(examples)
    is_training = F.col("scheduled_departure") < to_timestamp_column(now) - hours(
        24 * HOLDOUT_DAYS
    )
    model = RiskModel.fit(examples.where(is_training))
    scored = model.score(examples.where(~is_training))
    errors = model.errors(scored)
    log.info("delay risk on the last %d days: %s", HOLDOUT_DAYS, errors)
    model.save(examples.sparkSession, model_path, errors)
    return scored


def _build_categorical_features() -> dict[str, Column]:
    """Build categorical features, bucketing numeric values to handle outliers and nulls."""
    inbound_delay = _bucketise("inbound.delay_minutes", (5, 15, 30, 45, 60, 90, 150))
    ground_minutes = minutes_between("inbound.actual_arrival", "scheduled_departure")
    ground_time = _bucketise(ground_minutes, (15, 30, 45, 60, 120, 360, 720))
    is_same_airport = F.col("inbound.arrival_icao") == F.col("departure_icao")
    return {
        "airline": F.col("airline_icao"),
        "airport": F.col("departure_icao"),
        "hour": F.hour("scheduled_departure"),
        "condition": F.col("weather.weather_condition"),
        "wind": _bucketise("weather.wind_speed_ms", (5, 8, 11, 14)),
        "visibility": _bucketise("weather.visibility_m", (1000, 3000, 5000, 8000)),
        "inbound_delay": F.concat_ws("/", is_same_airport, inbound_delay),
        "ground_time": F.concat_ws("/", is_same_airport, ground_time),
    }


def _bucketise(value: ColumnOrName, bounds: tuple[int, ...]) -> Column:
    return sum((to_column(value) > bound).cast("int") for bound in bounds)


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(_build_categorical_features()),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    return hasher.transform(df)
