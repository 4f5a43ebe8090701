"""Data quality constraints for the warehouse tables."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmarts.operators.conform import create_small_df, union_all
from flightmarts.storage.table import Table
from flightmarts.warehouse.facts import STATUSES

Tables = Mapping[str, DataFrame]

# ICAO prefixes of the covered regions; other airports are intentionally absent from dim_airport.
COVERED_AIRPORT_CODE = "^[ELB]"


@dataclass(frozen=True)
class Constraint:
    """A named check with its input tables, a query for violating rows and a severity."""

    name: str
    reads: tuple[str, ...]
    violations: Callable[[Tables], DataFrame]
    severity: str = "fail"


def expression_is_true(name: str, table: str, condition: str) -> Constraint:
    """Require every row to satisfy a SQL condition. Rows where it evaluates to null pass."""
    return Constraint(
        name, (table,), lambda tables: tables[table].where(f"NOT ({condition})")
    )


def accepted_values(
    name: str, table: str, column: str, values: Sequence[str]
) -> Constraint:
    """Require a column to contain only the given values or null."""

    def find_invalid_rows(tables: Tables) -> DataFrame:
        return tables[table].where(~F.col(column).isin(*values))

    return Constraint(name, (table,), find_invalid_rows)


def unique(name: str, table: str, *key_columns: str) -> Constraint:
    """Require non-null keys to be unique. Each duplicated key counts as one violation."""

    def find_duplicate_keys(tables: Tables) -> DataFrame:
        return (
            tables[table]
            .dropna(subset=key_columns)
            .groupBy(*key_columns)
            .count()
            .where("count > 1")
        )

    return Constraint(name, (table,), find_duplicate_keys)


def foreign_key(name: str, child: str, parent: str, only: str = "true") -> Constraint:
    """Check referential integrity from ``child`` to ``parent``, both given as ``table.column``.

    Violations only warn, because reference data can lag behind the feeds.
    """
    (child_table, child_key), (parent_table, parent_key) = child.split(
        "."
    ), parent.split(".")

    def find_orphans(tables: Tables) -> DataFrame:
        known_keys = tables[parent_table].select(F.col(parent_key).alias(child_key))
        return (
            tables[child_table]
            .dropna(subset=child_key)
            .where(only)
            .join(known_keys, child_key, "left_anti")
        )

    return Constraint(name, (child_table, parent_table), find_orphans, severity="warn")


WAREHOUSE_CONSTRAINTS = (
    unique("flight_id_unique", "fact_flights", "flight_id"),
    expression_is_true(
        "one_airport",
        "fact_flights",
        "coalesce(departure_icao, arrival_icao) IS NOT NULL",
    ),
    accepted_values("status_accepted", "fact_flights", "status", STATUSES),
    expression_is_true(
        "delay_range", "fact_flights", "delay_minutes BETWEEN 0 AND 1440"
    ),
    foreign_key(
        "airline_known", "fact_flights.airline_icao", "dim_airline.airline_icao"
    ),
    *(
        foreign_key(
            f"{direction}_known",
            f"fact_flights.{direction}_icao",
            "dim_airport.airport_icao",
            only=f"{direction}_icao RLIKE '{COVERED_AIRPORT_CODE}'",
        )
        for direction in ("departure", "arrival")
    ),
    expression_is_true(
        "temperature_range", "weather", "temperature_c BETWEEN -80 AND 60"
    ),
    expression_is_true("wind_range", "weather", "wind_speed_ms BETWEEN 0 AND 100"),
    expression_is_true("visibility_positive", "weather", "visibility_m > 0"),
    expression_is_true(
        "coordinates_valid",
        "dim_airport",
        "abs(latitude_deg) <= 90 AND abs(longitude_deg) <= 180",
    ),
    expression_is_true("latitude_not_null", "dim_airport", "latitude_deg IS NOT NULL"),
    expression_is_true("rate_range", "airport_metrics", "on_time_rate BETWEEN 0 AND 1"),
)


def get_applicable_constraints(table_names: Collection[str]) -> list[Constraint]:
    """Return the warehouse constraints that depend only on the given tables."""
    return [
        check for check in WAREHOUSE_CONSTRAINTS if set(check.reads) <= set(table_names)
    ]


def check_constraints(
    tables: Tables,
    violations_table: Table,
    constraints: Sequence[Constraint] = WAREHOUSE_CONSTRAINTS,
) -> DataFrame:
    """Return each constraint's ``failures`` and ``outcome``, without raising on violations.

    Overwrites ``violations_table`` with the violating rows as JSON, labelled by ``test_name``.
    """
    violations = union_all(
        constraint.violations(tables).select(
            F.lit(constraint.name).alias("test_name"),
            F.to_json(F.struct("*")).alias("row"),
        )
        for constraint in constraints
    )
    violation_counts = violations_table.replace(violations).groupBy("test_name").count()
    severities = create_small_df(
        violation_counts.sparkSession,
        [(constraint.name, constraint.severity) for constraint in constraints],
        "test_name string, severity string",
    )
    return severities.join(violation_counts, "test_name", "left").select(
        "test_name",
        F.coalesce("count", F.lit(0)).alias("failures"),
        F.when(F.col("count") > 0, F.col("severity"))
        .otherwise("pass")
        .alias("outcome"),
    )
