"""Enrichment pipeline applied to position reports before they are written."""

from pyspark.sql import DataFrame

from flightmarts.enrichment.aircraft import classify_aircraft
from flightmarts.enrichment.emissions import estimate_emissions
from flightmarts.enrichment.legs import estimate_legs
from flightmarts.enrichment.lookups import AircraftLookups


def enrich_positions(
    reports: DataFrame, lookups: AircraftLookups, airports: DataFrame
) -> DataFrame:
    """Add aircraft identity, class, CO2 rate and estimated leg to each report.

    Each step joins a static table on a unique key, so the pipeline preserves the row count, is
    stateless, and supports both batch and streaming input.
    """
    # Keep the airport join in the middle to split whole-stage codegen for the other two steps.
    # When fused, their code is too large for the JVM to JIT-compile and runs several times slower.
    with_legs = estimate_legs(classify_aircraft(reports, lookups), airports)
    return estimate_emissions(with_legs, lookups.performance)
