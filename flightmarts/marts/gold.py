"""Gold mart registry and the job that builds, validates and publishes the marts."""

from collections import ChainMap
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmarts.marts import airports, airspace, network, punctuality, weather
from flightmarts.marts.daily_sums import DailySums
from flightmarts.marts.flights import real_flights
from flightmarts.operators.conform import union_all
from flightmarts.session import map_concurrently
from flightmarts.storage.scratch import truncate_lineage
from flightmarts.storage.table import TableVersion, Zone

VIEW_PREFIX = "gold_"

FLIGHT_TABLES = ("fact_flights", "real_flights")


class DuplicateKeyError(ValueError):
    """Raised before publishing when a mart contains duplicate keys."""


@dataclass(frozen=True)
class Mart:
    """A mart definition: unique key, input tables and a build function that takes them in order.

    For flight marts, ``cut`` names the ``DailySums`` grouping set that can replace flight rows.
    """

    key: tuple[str, ...]
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame] = lambda table: table
    cut: str | None = None


MARTS = {
    "airport_metrics": Mart(
        ("airport_icao",),
        ("real_flights", "dim_airport"),
        punctuality.airport_metrics,
        "airport",
    ),
    "airline_rankings": Mart(
        ("airline_icao",),
        ("real_flights", "dim_airline"),
        punctuality.airline_rankings,
        "airline",
    ),
    "delay_analysis": Mart(
        ("status",), ("fact_flights",), punctuality.delay_analysis, "status"
    ),
    "weather_impact": Mart(
        ("weather_condition",),
        ("fact_flights", "weather"),
        weather.weather_impact,
        "arrival",
    ),
    "seasonal_trends": Mart(
        ("flight_date", "hour_of_day"),
        ("real_flights",),
        punctuality.seasonal_trends,
        "hour",
    ),
    "sector_analysis": Mart(
        ("sector_code", "flight_date"),
        ("fact_flights",),
        punctuality.sector_analysis,
        "sector",
    ),
    "route_performance": Mart(
        ("origin", "destination", "airline"),
        ("dim_route", "fact_flights"),
        network.route_performance,
        "route",
    ),
    "official_traffic": Mart(
        ("airport_icao",),
        ("official_passengers", "dim_airport"),
        airports.official_traffic,
    ),
    "aircraft_class_mix": Mart(
        ("aircraft_class",), ("fact_positions",), airspace.class_mix
    ),
    "aircraft_utilization": Mart(
        ("type_icao",),
        ("dim_aircraft", "dim_route", "fact_emissions"),
        network.aircraft_utilization,
    ),
    "emission_factors": Mart(("aircraft_type",), ("fact_emissions",)),
    "fuel_price_series": Mart(("price_date", "region"), ("dim_fuel",)),
    "notice_summary": Mart(
        ("icao_location", "notam_type"), ("fact_notams",), airports.notice_summary
    ),
}


def plan_mart(
    name: str, tables: Mapping[str, DataFrame], sums: DailySums | None = None
) -> DataFrame:
    """Return a mart's DataFrame, reading from ``sums`` instead of flight rows when provided."""
    mart = MARTS[name]
    if sums and mart.cut:
        tables = ChainMap(dict.fromkeys(FLIGHT_TABLES, sums.by(mart.cut)), tables)
    return mart.build(*(tables[table] for table in mart.inputs))


def build_gold(
    warehouse: Mapping[str, DataFrame],
    gold: Zone,
    names: Iterable[str] = MARTS,
    get_metadata: Callable[[str], dict | None] = lambda name: None,
    sums: DailySums | None = None,
) -> dict[str, DataFrame]:
    """Build the named marts (all by default) and return them keyed by view name.

    ``warehouse`` holds the star schema and Silver's ``official_passengers``. Each table is opened
    once, so all marts read the same snapshot, and the shared flight deduplication runs only once.
    No mart is written until all have passed the key uniqueness check.
    """
    spark, names = gold.spark, list(names)
    required_inputs = {table for name in names for table in MARTS[name].inputs}
    tables = {
        table: warehouse[table] for table in _resolve_stored_inputs(required_inputs)
    }
    if "real_flights" in required_inputs and sums is None:
        tables["real_flights"] = truncate_lineage(real_flights(tables["fact_flights"]))

    marts = map_concurrently(
        spark, names, lambda name: truncate_lineage(plan_mart(name, tables, sums))
    )
    _require_unique_keys(marts)
    published = map_concurrently(
        spark,
        names,
        lambda name: gold.table(name).replace(marts[name], get_metadata(name)),
    )
    return register_marts(published)


def refresh_gold(
    warehouse: Mapping[str, DataFrame],
    versions: Mapping[str, TableVersion],
    gold: Zone,
    sums: DailySums,
) -> list[str]:
    """Build only marts that are missing or whose input versions changed, and return their names."""

    def get_input_versions(name: str) -> dict[str, int]:
        return {
            table: versions[table].number
            for table in _resolve_stored_inputs(MARTS[name].inputs)
        }

    gold_versions = gold.versions()
    stale_marts = [
        name
        for name in MARTS
        if name not in gold_versions
        or gold_versions[name].notes != get_input_versions(name)
    ]
    if stale_marts:
        build_gold(warehouse, gold, stale_marts, get_input_versions, sums)
    register_marts({name: gold[name] for name in MARTS if name not in stale_marts})
    return sorted(stale_marts)


def register_marts(marts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Register marts as ``gold_<name>`` temporary views and return the views."""
    views = {}
    for name, df in marts.items():
        df.createOrReplaceTempView(VIEW_PREFIX + name)
        views[VIEW_PREFIX + name] = df.sparkSession.table(VIEW_PREFIX + name)
    return views


def _resolve_stored_inputs(inputs: Iterable[str]) -> set[str]:
    return {"fact_flights" if table == "real_flights" else table for table in inputs}


def _require_unique_keys(marts: Mapping[str, DataFrame]) -> None:
    keys = union_all(
        df.select(
            F.lit(name).alias("mart"),
            F.to_json(F.struct(*MARTS[name].key)).alias("key"),
        )
        for name, df in marts.items()
    )
    duplicate = keys.groupBy("mart", "key").count().where("count > 1").first()
    if duplicate is not None:
        raise DuplicateKeyError(
            f"mart {duplicate.mart} repeats the key {duplicate.key}"
        )
