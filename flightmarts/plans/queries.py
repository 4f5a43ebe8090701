"""Entry points that run each end-to-end job once on a raw data directory in a fresh workspace."""

from pyspark.sql import DataFrame, SparkSession

from flightmarts.operators.conform import create_small_df
from flightmarts.plans.batch_run import DAILY_REPORT, BatchRun, FullBatchRun
from flightmarts.plans.lake_cycle import LakeCycle
from flightmarts.plans.live_collector import LiveCollector
from flightmarts.plans.views import Views
from flightmarts.serving.copy import ServingCopy
from flightmarts.serving.mirrors import Target
from flightmarts.sources.raw import RawZone
from flightmarts.storage.scratch import new_scratch_path


def lake_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full lake cycle and return the airport mart from the serving copy."""
    lake = LakeCycle(RawZone(spark, data_dir), new_scratch_path(spark))
    lake.run()
    return lake.serving["gold_airport_metrics"].drop("avg_flight_duration_min")


def audited_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a cycle with default and strict serving copies and return the outcome of each check."""
    strict_copy = ServingCopy(spark, new_scratch_path(spark))
    mirrors = [Target("strict", strict_copy.path, strict=True)]
    lake = LakeCycle(RawZone(spark, data_dir), new_scratch_path(spark), mirrors=mirrors)
    lake.run()
    copies = (lake.serving, strict_copy)
    flight_counts = [
        copy.table("fact_flights").read("flight_id string").count() for copy in copies
    ]
    checks = lake.run_reports.latest()["steps"]["checks"]["result"]
    return create_small_df(
        spark,
        [
            (name, check["failures"], check["outcome"], *flight_counts)
            for name, check in checks.items()
        ],
        """check_name string, failures bigint, outcome string, default_flights_served bigint,
           strict_flights_served bigint""",
    )


def batch_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job for all sources and return one measure per row of its main tables."""
    job = FullBatchRun(RawZone(spark, data_dir), new_scratch_path(spark))
    job.run()
    return job.overview()


def batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job and return the stored daily punctuality report."""
    job = BatchRun(RawZone(spark, data_dir), new_scratch_path(spark))
    job.run()
    return job.gold[DAILY_REPORT]


def live_collector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live position job on all available data and return the published reports."""
    views = Views.over(spark, data_dir)
    job = LiveCollector(
        spark, new_scratch_path(spark), views.lookups, views.silver["airports"]
    )
    return job.run(views.raw.stream("provider_payloads")).select(
        "icao24",
        "window_start",
        "collected_at",
        "data_source",
        "callsign",
        "latitude",
        "longitude",
        "aircraft_class",
        "co2_kg_per_hour",
        "route",
    )
