"""Flight delay distributions and trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmarts.functions.delays import (
    average_delay,
    cancelled_count,
    delay_class,
    is_cancelled,
    is_on_time,
    is_operated,
)
from flightmarts.functions.numbers import round_half_up, fraction_true, weighted_mean
from flightmarts.functions.times import (
    TimestampLike,
    to_utc_date,
    hours,
    to_timestamp_column,
)
from flightmarts.operators.joins import broadcast_if_small
from flightmarts.operators.ordered import OrderedGroups, previous_row, running_sum
from flightmarts.operators.percentiles import with_cumulative_counts, percentile

CURRENT_LOOKBACK_HOURS = 6
MOVING_AVERAGE_DAYS = 7

# Positive-delay statistics are only reported for airports with more delayed flights than this.
MIN_TAIL_SAMPLE_SIZE = 100

# The relative rank error of each airline's approximate percentiles is at most 1 / accuracy.
PERCENTILE_APPROX_ACCURACY = 1_000


def scheduled(fact_flights: DataFrame) -> DataFrame:
    """Return flights with a non-null scheduled departure."""
    return fact_flights.where(F.col("scheduled_departure").isNotNull())


def percentage_true(flag: Column, decimals: int) -> Column:
    """Return an aggregate for the rounded percentage of all rows where ``flag`` is true."""
    return round_half_up(100 * fraction_true(flag), decimals)


def compute_current_delays(fact_flights: DataFrame, now: TimestampLike) -> DataFrame:
    """Aggregate delays per airport for flights scheduled in the last six hours or in the future."""
    return (
        fact_flights.where(
            F.col("scheduled_departure")
            > to_timestamp_column(now) - hours(CURRENT_LOOKBACK_HOURS)
        )
        .groupBy(F.col("departure_icao").alias("airport_icao"))
        .agg(
            F.count("*").alias("total_flights"),
            F.avg("delay_minutes").alias("avg_delay_minutes"),
            F.max("delay_minutes").alias("max_delay_minutes"),
            cancelled_count().alias("cancelled_flights"),
        )
    )


def status_mix(fact_flights: DataFrame) -> DataFrame:
    """Compute the count, share and mean delay per status over all flights, departed or not."""
    status_stats = fact_flights.groupBy("status").agg(
        F.count("*").alias("flight_count"), average_delay(1).alias("avg_delay")
    )
    return status_stats.withColumn(
        "pct_of_flights", _percentage_of_total("flight_count")
    )


def aggregate_traffic_by_dimension(fact_flights: DataFrame) -> DataFrame:
    """Compute the count and mean delay of all flights per origin, destination and airline."""
    dimension_columns = ["departure_icao", "arrival_icao", "airline_icao"]
    return (
        fact_flights.unpivot("delay_minutes", dimension_columns, "sliced_by", "code")
        .groupBy("sliced_by", "code")
        .agg(F.count("*").alias("flights"), average_delay().alias("avg_delay_minutes"))
    )


def delay_distribution(fact_flights: DataFrame) -> DataFrame:
    """Aggregate operated flights and their total delay hours by delay class."""
    class_stats = (
        fact_flights.where(is_operated())
        .groupBy(delay_class().alias("delay_class"))
        .agg(
            F.count("*").alias("flight_count"),
            average_delay(1).alias("avg_delay"),
            round_half_up(F.sum("delay_minutes") / 60, 1).alias("total_delay_hours"),
        )
    )
    return class_stats.withColumn(
        "pct_of_flights", _percentage_of_total("flight_count")
    )


def build_hourly_profile(seasonal_trends: DataFrame) -> DataFrame:
    """Aggregate the hourly mart by hour of day and flag the peak hour."""
    hourly_stats = seasonal_trends.groupBy("hour_of_day").agg(
        F.count("*").alias("days"), *_rollup_aggregations()
    )
    traffic_window = Window.orderBy(F.desc("flight_count"), "hour_of_day")
    return hourly_stats.withColumn("is_peak", F.row_number().over(traffic_window) == 1)


def build_daily_profile(seasonal_trends: DataFrame) -> DataFrame:
    """Aggregate the hourly mart by date."""
    return seasonal_trends.groupBy("flight_date").agg(
        F.count("*").alias("hours"), *_rollup_aggregations()
    )


def compute_airport_percentiles(fact_flights: DataFrame) -> DataFrame:
    """Compute the exact p95 of all delays and p99 of positive delays per departure airport."""
    histogram = (
        fact_flights.where(F.col("departure_icao").isNotNull())
        .groupBy(F.col("departure_icao").alias("airport_icao"), "delay_minutes")
        .agg(F.count("*").alias("flights"), cancelled_count().alias("cancellations"))
    )
    flight_count = F.col("flights")
    weights = {
        "known": flight_count,
        "positive": F.when(F.col("delay_minutes") > 0, flight_count),
    }
    delayed_count = F.coalesce(F.sum("positive"), F.lit(0))
    has_enough_samples = delayed_count > MIN_TAIL_SAMPLE_SIZE
    positive_mean = weighted_mean("delay_minutes", "positive")
    positive_p99 = percentile("delay_minutes", "positive", 0.99)
    return (
        with_cumulative_counts(histogram, ["airport_icao"], "delay_minutes", weights)
        .groupBy("airport_icao")
        .agg(
            F.sum(flight_count).alias("flight_count"),
            F.sum("cancellations").alias("cancellations"),
            percentile("delay_minutes", "known", 0.95).alias("p95_delay"),
            delayed_count.alias("delayed_flights"),
            F.when(has_enough_samples, positive_mean).alias("avg_positive_delay"),
            F.when(has_enough_samples, positive_p99).alias("p99_positive_delay"),
        )
    )


def approximate_airline_percentiles(fact_flights: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 delay per airline using a mergeable, bounded-size sketch."""
    quantiles = F.percentile_approx(
        "delay_minutes", [0.5, 0.95, 0.99], PERCENTILE_APPROX_ACCURACY
    )
    return (
        fact_flights.dropna(subset=["airline_icao", "delay_minutes"])
        .groupBy("airline_icao")
        .agg(
            F.count("*").alias("flights"),
            F.max("delay_minutes").alias("max_delay"),
            quantiles[0].alias("p50_delay"),
            quantiles[1].alias("p95_delay"),
            quantiles[2].alias("p99_delay"),
        )
    )


def build_monthly_scorecard(fact_flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Rank known airlines by on-time percentage each month. A null delay counts as not on time."""
    monthly_stats = (
        scheduled(fact_flights)
        .groupBy(
            "airline_icao",
            F.trunc(to_utc_date("scheduled_departure"), "MM").alias("month_start"),
        )
        .agg(
            F.count("*").alias("total_flights"),
            average_delay(1).alias("avg_delay_min"),
            percentage_true(is_on_time(), 1).alias("on_time_pct"),
            percentage_true(is_cancelled(), 2).alias("cancellation_pct"),
        )
    )
    rank = F.rank().over(
        Window.partitionBy("month_start").orderBy(F.desc("on_time_pct"))
    )
    return monthly_stats.join(airlines, "airline_icao").select(
        "airline_icao",
        "month_start",
        "airline_name",
        *monthly_stats.columns[2:],
        rank.alias("month_rank"),
    )


def compute_airport_daily_trend(fact_flights: DataFrame) -> DataFrame:
    """Compute each airport's seven-day moving average delay and month-to-date cancellations.

    The windows run over daily aggregates, one row per airport and day, so hubs do not cause skew.
    """
    daily_stats = (
        scheduled(fact_flights)
        .where(F.col("departure_icao").isNotNull())
        .groupBy(
            F.col("departure_icao").alias("airport_icao"),
            to_utc_date("scheduled_departure").alias("flight_date"),
        )
        .agg(
            F.count("*").alias("flights"),
            cancelled_count().alias("cancelled_flights"),
            F.sum("delay_minutes").alias("delay_sum"),
            F.count("delay_minutes").alias("delay_count"),
        )
    )
    rolling_window = (
        Window.partitionBy("airport_icao")
        .orderBy(F.unix_date("flight_date"))
        .rangeBetween(1 - MOVING_AVERAGE_DAYS, 0)
    )
    month_window = Window.partitionBy(
        "airport_icao", F.trunc("flight_date", "MM")
    ).orderBy("flight_date")
    moving_average = F.try_divide(
        F.sum("delay_sum").over(rolling_window),
        F.sum("delay_count").over(rolling_window),
    )
    return daily_stats.select(
        "airport_icao",
        "flight_date",
        "flights",
        "cancelled_flights",
        moving_average.alias("moving_avg_delay"),
        F.sum("cancelled_flights").over(month_window).alias("month_cancelled_so_far"),
    )


def build_delay_history(fact_flights: DataFrame) -> DataFrame:
    """Return each flight's previous-leg delay, route delay change and airline running average."""
    sort_keys = ["scheduled_departure", "flight_id"]
    route_keys = ["departure_icao", "arrival_icao"]
    flights = scheduled(fact_flights).select(
        *sort_keys, *route_keys, "registration", "airline_icao", "delay_minutes"
    )
    rotations = OrderedGroups.of(flights, ["registration"], sort_keys)
    with_leg_lag = rotations.scan(leg=previous_row("delay_minutes")).rows()
    with_route_lag = OrderedGroups.of(with_leg_lag, route_keys, sort_keys).scan(
        route=previous_row("delay_minutes")
    )
    airline_averages = _compute_running_airline_averages(rotations.rows())

    previous_leg_delay = F.when(
        F.col("registration").isNotNull(), F.col("leg.delay_minutes")
    )
    previous_route_delay = F.when(
        F.concat(*route_keys).isNotNull(), F.col("route.delay_minutes")
    )
    return (
        with_route_lag.rows()
        .join(airline_averages, ["airline_icao", "scheduled_departure"], "left")
        .select(
            "flight_id",
            "scheduled_departure",
            "delay_minutes",
            previous_leg_delay.alias("previous_leg_delay"),
            (F.col("delay_minutes") - previous_route_delay).alias("route_delay_change"),
            "airline_running_avg",
        )
    )


def _compute_running_airline_averages(flights: DataFrame) -> DataFrame:
    """Compute each airline's running mean delay once per departure time, since ties share it."""
    totals_by_time = (
        flights.where(F.col("airline_icao").isNotNull())
        .groupBy("airline_icao", "scheduled_departure")
        .agg(
            F.sum("delay_minutes").alias("minutes"),
            F.count("delay_minutes").alias("known"),
        )
    )
    running_totals = OrderedGroups.of(
        totals_by_time, ["airline_icao"], ["scheduled_departure"]
    ).scan(minutes_so_far=running_sum("minutes"), known_so_far=running_sum("known"))
    average = F.try_divide("minutes_so_far", "known_so_far").alias(
        "airline_running_avg"
    )
    return broadcast_if_small(
        running_totals.rows().select("airline_icao", "scheduled_departure", average)
    )


def _rollup_aggregations() -> list[Column]:
    return [
        F.sum("flight_count").alias("flight_count"),
        F.avg("avg_delay_minutes").alias("avg_delay"),
        weighted_mean("on_time_rate", "flight_count").alias("weighted_on_time_rate"),
    ]


def _percentage_of_total(count_column: str) -> Column:
    """Return each row's percentage of the column total.

    The window is unpartitioned, so use only on small results, such as one row per class or status.
    """
    return round_half_up(
        100 * F.col(count_column) / F.sum(count_column).over(Window.partitionBy()), 1
    )
