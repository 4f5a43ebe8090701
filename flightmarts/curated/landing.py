"""Export recent raw rows to an append-only landing zone."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmarts.curated.domains import DOMAINS
from flightmarts.functions.times import hours, to_timestamp_column
from flightmarts.operators.conform import union_all
from flightmarts.session import map_concurrently
from flightmarts.sources.raw import RawZone
from flightmarts.storage.files import new_run_id
from flightmarts.storage.table import COMPRESSION

LOOKBACK_HOURS = 6


def export_recent(
    raw: RawZone,
    landing_path: str,
    domains: Iterable[str] = DOMAINS,
    lookback_hours: float = LOOKBACK_HOURS,
    now: datetime | None = None,
) -> DataFrame:
    """Copy rows collected within the lookback window unchanged and return a summary per domain.

    Files are written to ``<landing_path>/<domain>/dt=<date>/run=<id>``, so runs cannot overwrite
    each other. No folder is created for an empty domain. ``now`` defaults to the latest timestamp
    in the domains' raw tables.
    """
    domains = list(domains)
    now = now or raw.now(*sorted({DOMAINS[name].raw_table for name in domains}))
    run_date = now and now.date()
    run_id = new_run_id()

    def export_domain(name: str) -> DataFrame:
        domain = DOMAINS[name]
        df = domain.own_rows(raw.table(domain.raw_table))
        recent = df.where(
            F.col("collected_at") >= to_timestamp_column(now) - hours(lookback_hours)
        )
        written = recent.limit(0)
        if not recent.isEmpty():
            output_path = f"{landing_path}/{name}/dt={run_date}/run={run_id}"
            recent.write.parquet(output_path, compression=COMPRESSION)
            written = raw.spark.read.schema(recent.schema).parquet(output_path)
        return written.agg(
            F.lit(name).alias("domain"),
            F.lit(run_date).cast("date").alias("dt"),
            F.count("*").alias("records"),
            F.min("collected_at").alias("first_collected_at"),
            F.max("collected_at").alias("last_collected_at"),
        )

    return union_all(map_concurrently(raw.spark, domains, export_domain).values())
