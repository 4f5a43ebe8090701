"""Run job steps sequentially and record the outcome of each in a run report."""

import logging
import time
from collections.abc import Callable, Mapping
from typing import Any

from flightmarts.storage.files import Journal, utc_now

log = logging.getLogger(__name__)


def run_steps(
    steps: Mapping[str, Callable[[], Any]], journal: Journal
) -> dict[str, Any]:
    """Run the steps in order, append the run report to ``journal`` and return the report.

    Each step must return a small, JSON-serialisable result. If a step fails, the remaining steps
    are skipped, the report is still written, and the exception is re-raised.
    """
    step_reports = {
        name: {"status": "skipped", "result": None, "seconds": None, "error": None}
        for name in steps
    }
    report = {"status": "failed", "started_at": utc_now(), "steps": step_reports}
    try:
        for name, step in steps.items():
            _run_step(name, step, step_reports[name])
        report["status"] = "ok"
    finally:
        report["finished_at"] = utc_now()
        journal.append(report)
    return report


def _run_step(name: str, step: Callable[[], Any], step_report: dict[str, Any]) -> None:
    start_time = time.monotonic()
    try:
        step_report.update(result=step(), status="ok")
    except BaseException as error:
        step_report.update(status="failed", error=f"{type(error).__name__}: {error}")
        raise
    finally:
        step_report["seconds"] = round(time.monotonic() - start_time, 3)
        log.info(
            "step %s: %s after %.1f s",
            name,
            step_report["status"],
            step_report["seconds"],
        )
