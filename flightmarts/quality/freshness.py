"""Freshness checks based on the time since each warehouse table was last loaded."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.columns import first_matching_label
from flightmarts.functions.times import (
    TimestampLike,
    to_utc_date,
    to_timestamp_column,
    parse_date,
    seconds_between,
)
from flightmarts.operators.conform import union_all

WARNING_HOURS = 12
STALE_HOURS = 24


def freshness(tables: Mapping[str, DataFrame], now: TimestampLike) -> DataFrame:
    """Return the last load date, staleness and freshness status of each non-empty table.

    Staleness is measured from midnight at the start of the load date.
    """
    load_date = F.coalesce(parse_date("ingestion_date"), to_utc_date("collected_at"))
    latest_loads = union_all(
        df.agg(F.lit(name).alias("table_name"), F.max(load_date).alias("last_loaded"))
        for name, df in tables.items()
    )
    age_hours = (
        seconds_between(
            F.col("last_loaded").cast("timestamp_ntz"), to_timestamp_column(now)
        )
        / 3600
    )
    staleness = F.col("staleness_hours")
    status_rules = [
        ("STALE", staleness > STALE_HOURS),
        ("WARNING", staleness > WARNING_HOURS),
    ]
    return (
        latest_loads.dropna()
        .withColumn("staleness_hours", age_hours)
        .withColumn(
            "freshness_status", first_matching_label(status_rules, otherwise="FRESH")
        )
    )
