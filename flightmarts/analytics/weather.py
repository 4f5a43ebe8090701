"""Join flights to departure weather and analyse its impact on delays and cancellations."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.columns import first_matching_label
from flightmarts.functions.delays import cancelled_count, is_cancelled
from flightmarts.functions.numbers import round_half_up, weighted_mean
from flightmarts.operators.asof import asof_join
from flightmarts.operators.percentiles import with_cumulative_counts, percentile
from flightmarts.warehouse.dimensions import with_distance

OBSERVATION_TOLERANCE = timedelta(hours=1)

# Adverse weather criteria.
ADVERSE_VISIBILITY_M = 3000
ADVERSE_WIND_KMH = 50
ADVERSE_CONDITIONS = ("Thunderstorm", "Snow", "Fog", "Blizzard")

OBSERVATION_COLUMNS = (
    "observed_at",
    "weather_condition",
    "temperature_c",
    "wind_speed_ms",
    "visibility_m",
)
WEATHER_FACTORS = ("temperature_c", "wind_speed_ms", "visibility_m", "is_adverse")

# Without adverse weather, a delay longer than this is attributed to the carrier.
CARRIER_DELAY_MINUTES = 30

# Delay and distance thresholds for the passenger-rights compensation tiers.
COMPENSATION_DELAY_MINUTES = 180
FULL_COMPENSATION_DELAY_MINUTES = 240
MEDIUM_HAUL_KM = (1500, 3500)


def is_adverse() -> Column:
    """Return whether an observation shows adverse weather, treating nulls as not adverse."""
    adverse = (
        (F.col("visibility_m") < ADVERSE_VISIBILITY_M)
        | (F.col("wind_speed_ms") * 3.6 > ADVERSE_WIND_KMH)
        | F.col("weather_condition").isin(*ADVERSE_CONDITIONS)
    )
    return adverse.eqNullSafe(True)


def join_departure_weather(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Join each flight to the observation nearest its scheduled departure, within an hour."""
    with_weather = asof_join(
        flights,
        weather.select("station_icao", *OBSERVATION_COLUMNS),
        keys=("departure_icao", "station_icao"),
        times=("scheduled_departure", "observed_at"),
        alias="weather",
        direction="nearest",
        tolerance=OBSERVATION_TOLERANCE,
    )
    return with_weather.select(*flights.columns, "weather.*").withColumn(
        "is_adverse", F.when(F.col("observed_at").isNotNull(), is_adverse())
    )


def aggregate_delays_by_weather_and_month(flight_weather: DataFrame) -> DataFrame:
    """Compute mean delay, exact p95 delay and cancellation rate by departure weather and month."""
    keys = ["weather_condition", "year", "month"]
    histogram = (
        flight_weather.where(F.col("weather_condition").isNotNull())
        .withColumn("year", F.year("scheduled_departure"))
        .withColumn("month", F.month("scheduled_departure"))
        .groupBy(*keys, "delay_minutes")
        .agg(F.count("*").alias("flights"), cancelled_count().alias("cancellations"))
    )
    cancellation_rate = F.sum("cancellations") / F.sum("flights")
    return (
        with_cumulative_counts(
            histogram, keys, "delay_minutes", {"known": F.col("flights")}
        )
        .groupBy(*keys)
        .agg(
            F.sum("flights").alias("flights"),
            round_half_up(weighted_mean("delay_minutes", "known"), 1).alias(
                "avg_delay"
            ),
            percentile("delay_minutes", "known", 0.95).alias("p95_delay"),
            round_half_up(100 * cancellation_rate, 2).alias("cancellation_pct"),
        )
    )


def compute_delay_correlations(flight_weather: DataFrame) -> DataFrame:
    """Compute each weather factor's Pearson correlation with delay; null if either is constant."""

    def build_correlation_stats(factor: str) -> Column:
        value = F.when(F.col("delay_minutes").isNotNull(), F.col(factor).cast("double"))
        delay = F.when(F.col(factor).isNotNull(), F.col("delay_minutes"))
        both_vary = (F.min(value) < F.max(value)) & (F.min(delay) < F.max(delay))
        # In ANSI mode, the built-in ``corr`` raises an error for a constant column.
        pearson = F.try_divide(
            F.covar_pop(value, delay), F.stddev_pop(value) * F.stddev_pop(delay)
        )
        stats = (
            F.count(value).alias("pairs"),
            F.when(both_vary, pearson).alias("correlation"),
        )
        return F.struct(F.lit(factor).alias("factor"), *stats)

    factors = flight_weather.agg(
        F.array(*map(build_correlation_stats, WEATHER_FACTORS)).alias("factors")
    )
    return factors.select(F.inline("factors"))


def classify_delay_causes(flight_weather: DataFrame, airports: DataFrame) -> DataFrame:
    """Classify each flight's likely delay cause and compute the compensation per passenger."""
    delay = F.col("delay_minutes")
    distance = F.col("distance_km")
    cause = F.col("delay_cause")
    cause_rules = [
        ("CANCELLED", is_cancelled()),
        ("UNKNOWN", delay.isNull()),
        ("ON_TIME", delay <= 0),
        ("WEATHER", F.col("is_adverse")),
        ("CARRIER", delay > CARRIER_DELAY_MINUTES),
    ]
    medium_haul_min_km, medium_haul_max_km = MEDIUM_HAUL_KM
    long_haul_amount = F.when(delay < FULL_COMPENSATION_DELAY_MINUTES, 300).otherwise(
        600
    )
    amount_by_distance = (
        F.when(distance < medium_haul_min_km, 250)
        .when(distance <= medium_haul_max_km, 400)
        .when(distance > medium_haul_max_km, long_haul_amount)
    )
    compensation = F.when(
        (cause == "CARRIER") & (delay >= COMPENSATION_DELAY_MINUTES), amount_by_distance
    ).when(~cause.isin("CANCELLED", "UNKNOWN"), 0)
    return (
        with_distance(flight_weather, airports, "departure_icao", "arrival_icao")
        .withColumn(
            "delay_cause", first_matching_label(cause_rules, otherwise="OPERATIONAL")
        )
        .select("flight_id", cause, compensation.alias("compensation_eur"))
    )
