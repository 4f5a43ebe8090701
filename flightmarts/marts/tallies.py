"""Re-aggregatable flight measures, defined once for both flight-level and pre-aggregated data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.delays import is_cancelled, is_late, is_on_time
from flightmarts.functions.numbers import round_half_up

# Maps each measure to its aggregate function.
MEASURES = {
    "flights": F.sum,
    "cancellations": F.sum,
    "late_flights": F.sum,
    "on_time_sum": F.sum,
    "on_time_count": F.sum,
    "delay_sum": F.sum,
    "delay_count": F.sum,
    "least_delay": F.min,
    "greatest_delay": F.max,
    "duration_sum": F.sum,
    "duration_count": F.sum,
    "collected_at": F.max,
}


def with_measures(flights_df: DataFrame) -> DataFrame:
    """Add derivable ``MEASURES`` to facts or real flights; return pre-aggregated input as is."""
    columns = flights_df.columns
    if "flights" in columns:
        return flights_df
    delay = F.col("delay_minutes")
    on_time = F.col("is_on_time") if "is_on_time" in columns else is_on_time()
    measures = {
        "flights": F.lit(1),
        "cancellations": _flag_to_int(is_cancelled()),
        "late_flights": _flag_to_int(is_late()),
        "on_time_sum": _flag_to_int(on_time),
        "on_time_count": _flag_to_int(on_time.isNotNull()),
        "delay_count": _flag_to_int(delay.isNotNull()),
        **dict.fromkeys(("delay_sum", "least_delay", "greatest_delay"), delay),
    }
    if "flight_duration_minutes" in columns:
        duration = F.col("flight_duration_minutes")
        measures |= {
            "duration_sum": duration,
            "duration_count": _flag_to_int(duration.isNotNull()),
        }
    return flights_df.withColumns(measures)


def aggregate_measures(flights_df: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate the available measures to one row per key."""
    measures_df = with_measures(flights_df)
    measure_names = [name for name in MEASURES if name in measures_df.columns]
    return measures_df.groupBy(*keys).agg(
        *(MEASURES[name](name).alias(name) for name in measure_names)
    )


def mean(measure: str) -> Column:
    """Return an aggregate for the mean of ``delay``, ``duration`` or ``on_time``, ignoring nulls."""
    return F.try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_count"))


def share(measure: str) -> Column:
    """Return an aggregate for a count measure as a rounded fraction of all flights."""
    return round_half_up(F.try_divide(F.sum(measure), F.sum("flights")), 4)


def average_delay() -> Column:
    """Return the ``avg_delay_minutes`` aggregate: the rounded mean of non-null delays."""
    return round_half_up(mean("delay"), 2).alias("avg_delay_minutes")


def on_time_rate() -> Column:
    """Return the rounded ``on_time_rate`` aggregate, ignoring flights with a null on-time flag."""
    return round_half_up(mean("on_time"), 4).alias("on_time_rate")


def _flag_to_int(flag: Column) -> Column:
    return flag.eqNullSafe(True).cast("int")
