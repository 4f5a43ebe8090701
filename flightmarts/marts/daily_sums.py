"""Incremental daily flight aggregates that let scheduled jobs avoid a full fact table scan.

The fact table is stored by collection date, but two providers may report the same flight on
different days. Aggregates are therefore partitioned by departure date, which all records of a
flight share, and track which collection dates contain rows for each departure date.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.times import to_utc_date, hour_start
from flightmarts.marts.flights import real_flights
from flightmarts.marts.tallies import aggregate_measures, with_measures
from flightmarts.operators.conform import union_all
from flightmarts.operators.joins import collect_distinct_values
from flightmarts.storage.lake import Lake
from flightmarts.storage.table import Table

# Grouping sets (name -> grouping columns) for deduplicated flights and for raw fact rows.
REAL_FLIGHT_GROUPING_SETS = {
    "airport": ("departure_icao",),
    "airline": ("airline_icao", "departure_icao", "arrival_icao"),
    "hour": ("flight_date", "departure_hour"),
}
FACT_GROUPING_SETS = {
    "status": ("status", "actual_departure"),
    "sector": ("departure_icao", "scheduled_departure"),
    "route": ("departure_icao", "arrival_icao"),
    "arrival": ("arrival_icao", "scheduled_arrival"),
    "collection": ("collected_on",),
}


class DailySums:
    """Aggregates of a lake's flight fact table by day and grouping set."""

    def __init__(self, lake: Lake):
        self._facts = lake.warehouse.table("fact_flights", cluster_by="collected_at")
        self._sums = Table(
            lake.spark, f"{lake.path}/daily_sums", partition_by="service_day"
        )

    def by(self, grouping_set: str) -> DataFrame:
        """Return one grouping set's aggregates, which marts accept in place of flight rows."""
        return self._sums.read().where(F.col("cut") == grouping_set)

    def refresh(self) -> Self:
        """Recompute the days with added or removed rows in a single atomic write."""
        version = self._sums.version()
        changes = self._facts.read_changes(version.notes["days"] if version else {})
        metadata = {"days": changes.state}
        changed_partitions = set(changes.parts)
        # A fact table that is not stored by day has a single partition with an empty label.
        if version is None or "" in changed_partitions:
            self._sums.replace(_compute_daily_sums(self._facts.read()), metadata)
        elif changed_partitions:
            day_pair_col = F.struct(
                *(
                    F.col(name).cast("string")
                    for name in ("service_day", "collected_on")
                )
            )
            day_pairs = collect_distinct_values(self.by("collection"), day_pair_col)
            affected_days = collect_distinct_values(
                changes.rows, _service_day().cast("string")
            )
            affected_days |= {
                day
                for day, collected_on in day_pairs
                if collected_on in changed_partitions
            }
            source_partitions = changed_partitions | {
                collected_on for day, collected_on in day_pairs if day in affected_days
            }
            candidate_facts = self._facts.read_days(
                map(date.fromisoformat, source_partitions)
            )
            facts = candidate_facts.where(
                _service_day().cast("string").isin(sorted(affected_days))
            )
            self._sums.overwrite_dates(
                _compute_daily_sums(facts), affected_days, metadata
            )
        return self


def _service_day() -> Column:
    """Return the departure date, falling back to the collection date.

    A row with no departure time counts as a separate flight, so any fallback date is safe.
    """
    return to_utc_date(
        F.coalesce("scheduled_departure", "actual_departure", "collected_at")
    )


def _compute_daily_sums(facts: DataFrame) -> DataFrame:
    facts = facts.withColumn("service_day", _service_day())
    truncated_facts = facts.withColumns(
        {
            "scheduled_departure": to_utc_date("scheduled_departure").cast(
                "timestamp_ntz"
            ),
            "actual_departure": to_utc_date("actual_departure").cast("timestamp_ntz"),
            "scheduled_arrival": hour_start("scheduled_arrival"),
            "collected_on": to_utc_date("collected_at"),
        }
    )
    deduped_flights = real_flights(facts, also=["service_day"])
    return union_all(
        [
            _aggregate_grouping_sets(deduped_flights, REAL_FLIGHT_GROUPING_SETS),
            _aggregate_grouping_sets(truncated_facts, FACT_GROUPING_SETS),
        ]
    )


def _aggregate_grouping_sets(
    flights: DataFrame, grouping_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Aggregate all grouping sets in one pass. Grouping columns outside a row's set are null."""

    def mask_column(name: str) -> Column:
        matching_sets = [
            set_name for set_name in grouping_sets if name in grouping_sets[set_name]
        ]
        return F.when(F.col("cut").isin(matching_sets), F.col(name)).alias(name)

    grouping_columns = sorted(
        {name for columns in grouping_sets.values() for name in columns}
    )
    exploded = with_measures(flights).withColumn(
        "cut", F.explode(F.lit(list(grouping_sets)))
    )
    return aggregate_measures(
        exploded, "service_day", "cut", *map(mask_column, grouping_columns)
    )
