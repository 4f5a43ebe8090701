"""Data quality audit that runs before the lake is published."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from flightmarts.operators.joins import collect_distinct_dates
from flightmarts.quality.constraints import (
    Tables,
    check_constraints,
    get_applicable_constraints,
)
from flightmarts.quality.gate import validate_batches
from flightmarts.session import run_concurrently
from flightmarts.storage.append_log import AppendLog
from flightmarts.storage.scratch import truncate_lineage
from flightmarts.storage.table import Table
from flightmarts.streaming.runner import run_batches

Outcomes = dict[str, dict[str, Any]]


class RawReports(NamedTuple):
    """A raw dataset's input stream (``arrivals``) and its reader for given dates (``of_days``)."""

    arrivals: DataFrame
    of_days: Callable[[Sequence[date]], DataFrame]


def any_failed(outcomes: Outcomes) -> bool:
    """Return whether any check failed. Warnings do not count as failures."""
    return any(check["outcome"] == "fail" for check in outcomes.values())


class Audit:
    """Runs the constraint checks and batch quality gate, storing results under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self.violations = Table(spark, f"{path}/violations")

    def implausible(self, dataset: str) -> AppendLog:
        """Return the log of raw reports that violated a quality gate rule."""
        return AppendLog(self._spark, f"{self._path}/implausible/{dataset}")

    def run(self, tables: Tables, raw_datasets: Mapping[str, RawReports]) -> Outcomes:
        """Audit the tables and raw datasets; return ``failures`` and ``outcome`` by check name.

        A failed check does not raise or stop the other checks.
        """
        constraint_results, *failed_day_counts = run_concurrently(
            self._spark,
            lambda: check_constraints(
                tables, self.violations, get_applicable_constraints(tables)
            ).collect(),
            *(
                partial(self._failed_days, dataset, raw)
                for dataset, raw in raw_datasets.items()
            ),
        )
        gate_results = [
            (f"gate_{dataset}", day_count, "fail" if day_count else "pass")
            for dataset, day_count in zip(raw_datasets, failed_day_counts, strict=True)
        ]
        return {
            name: {"failures": failures, "outcome": outcome}
            for name, failures, outcome in [*constraint_results, *gate_results]
        }

    def _failed_days(self, dataset: str, raw: RawReports) -> int:
        """Count all failed days, revalidating only those with new reports since the last audit."""
        results_table = Table(self._spark, f"{self._path}/verdicts/{dataset}")

        def revalidate_affected_days(batch: DataFrame, _batch_id: int) -> None:
            reports = truncate_lineage(
                raw.of_days(collect_distinct_dates(batch, "collected_at"))
            )
            daily_results = validate_batches(
                dataset, reports, self.implausible(dataset)
            )
            results_table.upsert(daily_results, ["batch_date"])

        timestamps = raw.arrivals.select("collected_at")
        run_batches(
            timestamps, f"{self._path}/progress/{dataset}", revalidate_affected_days
        )
        return results_table.read("batch_failed boolean").where("batch_failed").count()
