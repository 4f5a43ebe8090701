"""Build the curated zone. Raw domains are trimmed, typed and deduplicated, but not validated."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmarts.curated.domains import DOMAINS, FLIGHT_DOMAINS
from flightmarts.functions.delays import average_delay, on_time_rate
from flightmarts.functions.numbers import finite_or_null
from flightmarts.functions.times import to_utc_date, parse_utc
from flightmarts.operators.conform import to_schema, trim_text, union_all
from flightmarts.operators.dealing import DayPartitioner
from flightmarts.operators.dedup import keep_latest, latest_first_order
from flightmarts.session import map_concurrently
from flightmarts.sources.schemas import RAW_TABLE_SCHEMAS
from flightmarts.storage.files import Folder
from flightmarts.storage.table import Table, Zone

VIEW_PREFIX = "curated_"
DAILY_TRAFFIC_TABLE = "daily_traffic"


def curate(domain_name: str, raw_df: DataFrame, *, by_day: bool = False) -> DataFrame:
    """Return the latest row per business key, with its collection date as ``partition_date``.

    If the key includes the date, set ``by_day`` to distribute rows for a date-partitioned write.
    """
    domain = DOMAINS[domain_name]
    double_cols = {
        column: finite_or_null(column)
        for column, dtype in raw_df.dtypes
        if dtype == "double"
    }
    timestamp_cols = {column: parse_utc(column) for column in domain.time_columns}
    typed = domain.own_rows(trim_text(raw_df)).withColumns(
        {**double_cols, **timestamp_cols, "partition_date": to_utc_date("collected_at")}
    )
    if by_day:
        partitioner = DayPartitioner.of(typed, "partition_date", domain.business_key)
        return partitioner.deduplicate(typed, keep_latest)
    return keep_latest(typed, domain.business_key)


def union_curated_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union curated tables, recording each row's source table in ``curated_table``."""
    return union_all(
        df.select(F.lit(name).alias("curated_table"), "*")
        for name, df in tables.items()
    )


def daily_traffic(flights: DataFrame) -> DataFrame:
    """Count flights per curated table and day, with delay metrics that ignore null delays."""
    return flights.groupBy("curated_table", "partition_date").agg(
        F.count("*").alias("flights"),
        F.count("delay_minutes").alias("flights_with_known_delay"),
        average_delay().alias("avg_delay_minutes"),
        on_time_rate().alias("on_time_rate"),
    )


def curated_table(spark: SparkSession, curated_path: str, table_name: str) -> Table:
    """Return a handle to a date-partitioned table in the curated zone."""
    return Table(spark, f"{curated_path}/{table_name}", partition_by="partition_date")


def read_raw_domain(
    spark: SparkSession, raw_path: str, domain_name: str, days: Sequence[date] = ()
) -> DataFrame | None:
    """Read a domain from a landing zone or a folder of raw tables; return None if missing.

    ``days`` filters by collection date. A row cannot land before it is collected, so earlier
    landing zone partitions are pruned.
    """
    folder = Folder(spark, raw_path)
    table_name = DOMAINS[domain_name].raw_table
    schema = to_schema(RAW_TABLE_SCHEMAS[table_name])
    for candidate in filter(
        folder.exists,
        (domain_name, f"raw_{domain_name}", table_name, f"{table_name}.parquet"),
    ):
        df = spark.read.schema(schema).parquet(f"{raw_path}/{candidate}")
        if days:
            partition_filter = (
                F.col("dt") >= min(days) if "dt" in df.columns else F.lit(True)
            )
            df = df.where(
                partition_filter & to_utc_date("collected_at").isin(list(days))
            )
        return df.select(*schema.names)
    return None


def run_curation(
    spark: SparkSession,
    raw_path: str,
    curated_path: str,
    domains: Iterable[str] = DOMAINS,
    days: Sequence[date] = (),
) -> dict[str, DataFrame]:
    """Curate the domains under ``raw_path``, register temp views and return the tables written.

    Raw rows, optionally filtered to ``days``, are upserted by business key, overwriting only the
    affected date partitions. Retries are therefore idempotent, loading a partial day preserves
    existing rows, and a revision removes the superseded row from its original partition.
    """
    raw_by_domain = {
        name: read_raw_domain(spark, raw_path, name, days) for name in domains
    }
    raw_by_domain = {name: df for name, df in raw_by_domain.items() if df is not None}
    if not raw_by_domain:
        raise FileNotFoundError(f"none of the domains is under {raw_path}")

    def upsert_domain(domain_name: str) -> DataFrame:
        table = curated_table(spark, curated_path, DOMAINS[domain_name].curated_table)
        business_key = DOMAINS[domain_name].business_key
        by_day = "partition_date" in business_key
        curated = curate(domain_name, raw_by_domain[domain_name], by_day=by_day)
        return table.merge(curated, business_key, latest_first_order(), by_day=by_day)

    merged_by_domain = map_concurrently(spark, raw_by_domain, upsert_domain)
    tables = {DOMAINS[name].curated_table: df for name, df in merged_by_domain.items()}
    if not raw_by_domain.keys().isdisjoint(FLIGHT_DOMAINS):
        tables[DAILY_TRAFFIC_TABLE] = _refresh_daily_traffic(Zone(spark, curated_path))
    for name, df in tables.items():
        df.createOrReplaceTempView(VIEW_PREFIX + name)
    return tables


def _refresh_daily_traffic(zone: Zone) -> DataFrame:
    """Recompute daily traffic for dates that changed in any flight table since the last refresh."""
    traffic_table = curated_table(zone.spark, zone.path, DAILY_TRAFFIC_TABLE)
    checkpoints = version.notes if (version := traffic_table.version()) else {}
    table_names = (DOMAINS[name].curated_table for name in FLIGHT_DOMAINS)
    tables = {
        name: curated_table(zone.spark, zone.path, name)
        for name in table_names
        if name in zone
    }
    changes = {
        name: table.read_changes(checkpoints.get(name, {}))
        for name, table in tables.items()
    }
    changed_days = {
        date.fromisoformat(day) for change in changes.values() for day in change.parts
    }
    flights = union_curated_tables(
        {name: table.read_days(changed_days) for name, table in tables.items()}
    )
    new_checkpoints = {name: change.state for name, change in changes.items()}
    return traffic_table.overwrite_dates(
        daily_traffic(flights), changed_days, new_checkpoints
    )
