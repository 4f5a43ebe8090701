"""Tests that operator results are unchanged by mid-task failures and lost shuffle files."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ProcessPoolExecutor
from contextlib import contextmanager
from functools import cache, partial
from itertools import islice
from multiprocessing import get_context
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import SparkSession

from flightmarts.llm import queries, tasks
from flightmarts.session import build_session
from tests.support import assert_same_table, get_sample_dir

# Queries whose tasks write files, salt rows or keep state across batches.
STATEFUL_QUERIES = (
    "token_shard_contents",
    "packed_pieces",
    "repeated_passages",
    "similar_documents",
    "language_model_scores",
)


def crash_first_attempt(marks: Path, _layout: pa.Schema) -> None:
    """Fail the first attempt of each task."""
    task_context = TaskContext.get()
    if task_context.attemptNumber() == 0:
        (marks / str(task_context.taskAttemptId())).touch()
        raise RuntimeError("simulated crash")


def lose_shuffle_files(marks: Path, layout: pa.Schema) -> None:
    """Fail the second task of each step once and delete the session's shuffle files.

    The first task has already finished, so its output must be consistent with the recomputed rows.
    """
    marker_file = marks / "-".join(layout.names)
    shuffle_files = list(marks.parent.glob("executor/blockmgr-*/*/shuffle_*"))
    if (
        shuffle_files
        and TaskContext.get().partitionId() == 1
        and not marker_file.exists()
    ):
        marker_file.touch()
        for file in shuffle_files:
            file.unlink(missing_ok=True)
        raise RuntimeError("simulated loss of the executor")


@contextmanager
def after_first_output(fault: Callable[[pa.Schema], None]) -> Iterator[None]:
    """Inject the fault into every Python task after it yields its first batch."""
    original_as_batches = tasks._as_batches

    def as_batches_with_fault(results, layout):
        batches = original_as_batches(results, layout)
        yield from islice(batches, 1)
        fault(layout)
        yield from batches

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tasks, "_as_batches", as_batches_with_fault)
        yield


def start_session(scratch: Path) -> None:
    """Start a single-core Spark session so that tasks run in order."""
    # SPARK_LOCAL_DIRS overrides spark.local.dir, so an inherited value would redirect shuffle files.
    os.environ["SPARK_LOCAL_DIRS"] = str(scratch / "executor")
    spark_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.checkpoint.dir": str(scratch / "shared"),
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[2]),
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    build_session("local[1,2]", spark_conf).sparkContext.setLogLevel("OFF")


def run(name: str) -> pa.Table:
    return getattr(queries, name)(
        SparkSession.active(), get_sample_dir("sf0.001")
    ).toArrow()


run_baseline = cache(run)


def run_both_ways(name: str, fault: Callable, marks: Path) -> tuple[pa.Table, pa.Table]:
    with after_first_output(partial(fault, marks)):
        result_with_fault = run(name)
    return result_with_fault, run_baseline(name)


@pytest.fixture(scope="module")
def scratch(tmp_path_factory):
    return tmp_path_factory.mktemp("retries")


@pytest.fixture(scope="module")
def process(scratch):
    """Provide a separate process and Spark session, as the shared session does not retry tasks."""
    with ProcessPoolExecutor(
        1, get_context("spawn"), start_session, (scratch,)
    ) as pool:
        yield pool


@pytest.mark.parametrize("fault", [crash_first_attempt, lose_shuffle_files])
@pytest.mark.parametrize("name", STATEFUL_QUERIES)
def test_results_match_baseline_after_injected_fault(process, scratch, name, fault):
    marker_dir = scratch / f"{name}-{fault.__name__}"
    marker_dir.mkdir()
    result_with_fault, baseline = process.submit(
        run_both_ways, name, fault, marker_dir
    ).result()
    assert any(marker_dir.iterdir()) and baseline.num_rows > 0
    assert_same_table(result_with_fault, baseline)
