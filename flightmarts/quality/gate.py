"""Quality gate for raw batches.

A few invalid values are expected; a high error rate indicates a broken feed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.numbers import finite_or_null, parse_plain_decimal
from flightmarts.functions.times import to_utc_date, parse_utc
from flightmarts.operators.dedup import drop_exact_duplicates
from flightmarts.silver.weather import TEMPERATURE_RANGE_C
from flightmarts.storage.append_log import AppendLog

MAX_ERROR_RATE = 0.05


class BatchRejectedError(ValueError):
    """Raised when a batch's error rate exceeds ``MAX_ERROR_RATE``."""


def _weather_rules() -> dict[str, Column]:
    return {
        "temperature_range": finite_or_null("temperature_c").between(
            *TEMPERATURE_RANGE_C
        ),
        "humidity_range": finite_or_null("humidity_pct").between(0, 100),
        "wind_range": (finite_or_null("wind_speed_ms") * 3.6).between(0, 300),
        "visibility_range": finite_or_null(parse_plain_decimal("visibility_m")).between(
            0, 100_000
        ),
        "pressure_range": finite_or_null("pressure_hpa").between(800, 1100),
    }


def _flight_rules() -> dict[str, Column]:
    delay = finite_or_null("delay_minutes")
    departed_late = parse_utc("actual_departure") > parse_utc("scheduled_departure")
    return {
        "delay_range": delay.between(0, 1440),
        "delay_matches_times": F.when(delay > 0, departed_late),
    }


# Validation rules by dataset. A rule that evaluates to null is not a violation.
RULES: dict[str, Callable[[], dict[str, Column]]] = {
    "weather": _weather_rules,
    "flights": _flight_rules,
}


def validate_batches(
    dataset: str, raw: DataFrame, violation_log: AppendLog
) -> DataFrame:
    """Log rows that violate a rule, and return each day's error rate and pass/fail result."""
    violated_rules = [F.when(~rule, name) for name, rule in RULES[dataset]().items()]
    is_invalid = F.coalesce(*violated_rules).isNotNull()
    violation_log.add(
        raw.where(is_invalid).withColumn(
            "broken_rules", F.concat_ws(",", *violated_rules)
        )
    )

    row_results = raw.select(
        "seq", to_utc_date("collected_at").alias("batch_date"), is_invalid.alias("bad")
    )
    error_rate = F.count_if("bad") / F.count("*")
    return (
        drop_exact_duplicates(row_results)
        .groupBy(F.lit(dataset).alias("dataset"), "batch_date")
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if("bad").alias("bad_rows"),
            error_rate.alias("error_rate"),
            (error_rate > MAX_ERROR_RATE).alias("batch_failed"),
        )
    )


def require_passed(batch_results: DataFrame) -> None:
    """Raise ``BatchRejectedError`` for the failed batch with the highest error rate, if any."""
    worst_batch = (
        batch_results.where("batch_failed").orderBy(F.desc("error_rate")).first()
    )
    if worst_batch is not None:
        raise BatchRejectedError(
            f"{worst_batch.error_rate:.1%} of the {worst_batch.dataset} rows of {worst_batch.batch_date} are bad"
        )
