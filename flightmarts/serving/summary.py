"""Headline metrics, precomputed so that page views never scan a fact table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.delays import is_operated
from flightmarts.functions.numbers import round_half_up
from flightmarts.functions.times import (
    MICROSECOND_TIMESTAMP_FORMAT,
    format_iso_timestamp,
)
from flightmarts.marts.tallies import share, with_measures
from flightmarts.operators.conform import union_all
from flightmarts.storage.scratch import truncate_lineage
from flightmarts.storage.table import Table

# Maps each summarized table to the name of its row count metric.
COUNTED_TABLES = {
    "fact_flights": "total_flights",
    "dim_airport": "airports",
    "dim_airline": "airlines",
    "fact_positions": "positions",
}

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": MICROSECOND_TIMESTAMP_FORMAT,
}


def compute_headline_metrics(
    warehouse: Mapping[str, DataFrame], status_agg_df: DataFrame | None = None
) -> DataFrame:
    """Return one row of overall metrics, with the latest data timestamp as ``as_of``.

    Rates are 0 rather than null when there are no flights, because pages always need a number.
    If given, ``status_agg_df`` (aggregates by status) is used instead of the flight fact table.
    """
    flights_df = (
        with_measures(warehouse["fact_flights"])
        if status_agg_df is None
        else status_agg_df
    )
    delay_totals = (
        F.sum(F.when(is_operated(), F.col(name)))
        for name in ("delay_sum", "delay_count")
    )
    max_collected_at = F.max("collected_at").alias("as_of")

    def aggregate_table(table: str, *extra_aggs: Column) -> DataFrame:
        return warehouse[table].agg(
            F.count("*").alias(COUNTED_TABLES[table]), *extra_aggs
        )

    table_metrics_df = union_all(
        [
            flights_df.agg(
                F.sum("flights").alias("total_flights"),
                round_half_up(F.try_divide(*delay_totals), 2).alias(
                    "avg_delay_minutes"
                ),
                share("cancellations").alias("cancellation_rate"),
                max_collected_at,
            ),
            aggregate_table("dim_airport"),
            aggregate_table("dim_airline"),
            aggregate_table("fact_positions", max_collected_at),
            warehouse["weather"].agg(F.max("observed_at").alias("as_of")),
        ]
    )
    metric_names = [*table_metrics_df.drop("as_of").columns, "as_of"]
    return table_metrics_df.agg(
        *(F.max(name).alias(name) for name in metric_names)
    ).fillna(0)


def store_site_summary(warehouse: Mapping[str, DataFrame], table: Table) -> DataFrame:
    """Overwrite the table with the output of ``to_summary_rows`` and return the metrics."""
    metrics_df = truncate_lineage(compute_headline_metrics(warehouse))
    table.replace(to_summary_rows(metrics_df))
    return metrics_df


def summary_time(summary_df: DataFrame) -> Column:
    """Return a stored summary's full-precision ``as_of`` timestamp as a scalar subquery."""
    as_of = F.from_json("payload_json", "as_of timestamp_ntz", _JSON_OPTIONS)["as_of"]
    return summary_df.where(F.col("key") == "manifest").agg(F.max(as_of)).scalar()


def to_summary_rows(metrics_df: DataFrame) -> DataFrame:
    """Convert ``compute_headline_metrics`` output to four rows of ``key`` and ``payload_json``."""
    total_flights = F.col("total_flights")
    as_of = format_iso_timestamp("as_of").alias("as_of")
    payloads = {
        "kpis": [
            total_flights,
            "avg_delay_minutes",
            "cancellation_rate",
            "airports",
            "airlines",
        ],
        "freshness": [as_of, total_flights, (total_flights > 0).alias("has_flights")],
        "manifest": ["airports", total_flights.alias("flights"), "positions", "as_of"],
        "catalog": [
            F.col(count_col).alias(name) for name, count_col in COUNTED_TABLES.items()
        ],
    }
    json_df = metrics_df.select(
        *(
            F.to_json(F.struct(*cols), _JSON_OPTIONS).alias(key)
            for key, cols in payloads.items()
        )
    )
    return json_df.unpivot([], list(payloads), "key", "payload_json")
