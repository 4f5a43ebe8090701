"""End-to-end tests for the jobs and their CLI, including failures and restarts."""

import json
from pathlib import Path

import pytest

from flightmarts import cli, plain_sql
from flightmarts.catalog import named_queries
from flightmarts.marts.gold import MARTS
from flightmarts.operators.conform import create_small_df
from flightmarts.plans.batch_run import BatchRun, FullBatchRun
from flightmarts.plans.lake_cycle import LakeCycle
from flightmarts.serving.copy import ServingCopy
from flightmarts.serving.mirrors import PublishingError, Target, publish_lake
from flightmarts.sources.raw import RawZone
from flightmarts.storage.table import Zone
from tests.awkward import build_edge_case_tables
from tests.support import (
    assert_matches_sql,
    at,
    fail_before_commit,
    list_data_files,
    write_raw_file,
    write_raw_in_batches,
    raw_table,
    get_sample_dir,
    collect_sorted_tuples,
)


def write_other_raw_tables(raw_dir, but):
    for name, rows in build_edge_case_tables().items():
        if name != but:
            write_raw_file(raw_dir, name, rows)


def get_step_statuses(report):
    return [step["status"] for step in report["steps"].values()]


def get_step_result(report, step):
    return report["steps"][step]["result"]


@pytest.fixture(scope="module")
def cycled(spark, tmp_path_factory):
    """Return a lake after running one cycle over the sample tables."""
    lake = LakeCycle(
        RawZone(spark, get_sample_dir("sf0.01")), str(tmp_path_factory.mktemp("lake"))
    )
    lake.run(now=at(240))
    return lake


def test_served_marts_have_no_all_null_columns(cycled):
    for name in MARTS:
        mart = cycled.serving[f"gold_{name}"].toArrow()
        null_columns = [
            column
            for column in mart.column_names
            if mart[column].null_count == len(mart)
        ]
        assert (name, null_columns) == (name, [])
    for _, litres, fuel, co2, tonnes in cycled.serving[
        "gold_emission_factors"
    ].collect():
        assert (litres * 0.8 * 2.52, fuel * 2.52, tonnes * 1000) == pytest.approx(
            [co2] * 3, abs=1
        )


def test_cycle_without_new_messages_does_not_rewrite_facts_or_marts(cycled):
    def list_lake_files():
        zones = (cycled.silver_tables, cycled.warehouse, cycled.gold)
        return {file for zone in zones for file in list_data_files(Path(zone.path))}

    files_before = list_lake_files()
    report = cycled.run(now=at(240.25))
    assert (
        list_lake_files(),
        get_step_result(report, "warehouse"),
        get_step_result(report, "gold"),
    ) == (files_before, [], [])
    assert set(get_step_result(report, "publish")["primary"]["rows_sent"].values()) == {
        0
    }


def test_publish_syncs_selected_tables_and_isolates_target_failures(
    spark, cycled, tmp_path
):
    def publish(*targets):
        results = publish_lake(
            cycled, cycled.silver_tables["positions"], targets, at(240)
        )
        return [result["status"] for result in results.values()]

    mirror = ServingCopy(spark, str(tmp_path))
    broken_target = Target("broken", "nowhere://x", ())
    assert publish(broken_target, Target("late", mirror.path, ["weather"])) == [
        "failed",
        "published",
    ]
    assert mirror["weather"].count() == cycled.warehouse["weather"].count()
    publish(Target("late", mirror.path, ["site_ops"]))
    assert list(mirror) == ["site_ops", "site_summary"]
    assert json.loads(mirror["site_ops"].first().run_report)["status"] == "ok"
    with pytest.raises(PublishingError):
        publish(broken_target)
    with pytest.raises(ValueError, match="unknown tables"):
        Target("typo", mirror.path, ["wether"])


def test_cli_bundles_existing_lake(spark, cycled, tmp_path):
    site_dir = tmp_path / "site"
    health_dir = str(tmp_path / "health")
    messages = [
        {"topic": topic, "payload": "{}"}
        for topic in ("positions", "flights", "flights")
    ]
    write_raw_file(tmp_path, "bus_messages", raw_table("bus_messages", messages))
    cli.main(
        ["stream", "feed-health", "--raw", str(tmp_path), "--out", health_dir], spark
    )
    cli.main(
        [
            "bundle",
            "--lake",
            cycled.path,
            "--out",
            str(site_dir),
            "--feed-health",
            health_dir,
        ],
        spark,
    )
    manifest = json.loads((site_dir / "manifest.json").read_text())["datasets"]
    counts = [
        manifest[name]["records"] for name in ("operations", "freshness", "catalog")
    ]
    assert counts == [1, 2, 24]
    pages = [
        json.loads((site_dir / page).read_text())
        for page in manifest["feed_health"]["files"]
    ]
    feeds = [(feed["dataset"], feed["messages"]) for page in pages for feed in page]
    assert feeds == [("flights", 2), ("positions", 1)]


def test_strict_cycle_blocks_publishing_until_checks_pass(spark, tmp_path):
    def run_cycle(seq, *delays):
        flight = {"departure_icao": "EAAA", "data_source": "schedule"}
        messages = [
            {"seq": seq + index, "collected_at": at(seconds=seq), "topic": "flights"}
            | {
                "payload": json.dumps(
                    flight | {"flight_id": f"f{index}", "delay_minutes": delay}
                )
            }
            for index, delay in enumerate(delays)
        ]
        write_raw_file(tmp_path, "bus_messages", raw_table("bus_messages", messages))
        report = lake.run(now=at())
        checks = get_step_result(report, "checks")
        failed_checks = [name for name in checks if checks[name]["outcome"] == "fail"]
        status = get_step_result(report, "publish")["primary"]["status"]
        return failed_checks, status, lake.serving["fact_flights"].count()

    lake = LakeCycle(RawZone(spark, str(tmp_path)), str(tmp_path / "lake"), strict=True)
    assert run_cycle(0, 0) == ([], "published", 1)
    assert run_cycle(100, 0, 2000) == (["delay_range", "gate_flights"], "blocked", 1)
    assert collect_sorted_tuples(
        lake.audit.implausible("flights").read("seq bigint")
    ) == [(101,)]
    assert run_cycle(200, *[0] * 17) == ([], "published", 17)


def test_cycle_recovers_from_failure_and_serves_complete_result(
    spark, tmp_path, awkward_dir
):
    raw_dir = tmp_path / "raw"
    lake_dir = tmp_path / "lake"
    write_other_raw_tables(raw_dir, but="bus_messages")
    batches = write_raw_in_batches(
        raw_dir, "bus_messages", build_edge_case_tables()["bus_messages"], 2
    )
    lake = LakeCycle(RawZone(spark, str(raw_dir)), str(lake_dir))
    next(batches)
    lake.run(now=at(96))
    served_before = collect_sorted_tuples(lake.serving["gold_airport_metrics"])

    next(batches)
    with fail_before_commit("warehouse/fact_flights"):
        lake.run(now=at(96.25))
    assert get_step_statuses(lake.run_reports.latest()) == [
        "ok",
        "ok",
        "failed",
        *["skipped"] * 4,
    ]
    assert collect_sorted_tuples(lake.serving["gold_airport_metrics"]) == served_before

    report = lake.run(now=at(96.5))

    mart_df = lake.serving["gold_airport_metrics"].drop("avg_flight_duration_min")
    assert_matches_sql(mart_df, plain_sql.build_statement("lake_cycle"), awkward_dir)
    assert report["steps"]["bronze"]["result"] == {"batches": 0}
    assert (
        get_step_result(report, "publish")["primary"]["actions"]["dim_airport"]
        == "unchanged"
    )
    for name in ("fact_flights", "weather"):
        assert lake.serving[name].count() == lake.warehouse[name].count()
    assert len(list((lake_dir / "reports" / "quality").glob("*.json"))) == 2


def test_batch_job_resumes_after_failed_step(spark, tmp_path, awkward_dir):
    write_other_raw_tables(tmp_path, but="provider_payloads")
    payloads = build_edge_case_tables()["provider_payloads"]
    job = FullBatchRun(RawZone(spark, str(tmp_path)), str(tmp_path / "lake"))
    for _ in write_raw_in_batches(tmp_path, "provider_payloads", payloads, 2):
        with fail_before_commit("quality_trends"):
            job.run()
    failed_report = job.run_reports.latest()
    assert (failed_report["status"], get_step_statuses(failed_report)) == (
        "failed",
        [*["ok"] * 4, "failed", "skipped"],
    )
    assert "simulated crash" in failed_report["steps"]["gold"]["error"]

    assert job.run()["status"] == "ok"

    assert_matches_sql(
        job.gold["quality_trends"], plain_sql.build_statement("batch_run"), awkward_dir
    )
    assert_matches_sql(
        job.overview(), plain_sql.build_statement("batch_all_sources"), awkward_dir
    )


def test_strict_batch_job_blocks_gold_refresh_until_checks_pass(spark, tmp_path):
    def run_batch(payload_id, *delays):
        flight = {
            "dep_icao": "EAAA",
            "arr_icao": "EBBB",
            "dep_time_utc": "2025-03-29 06:00",
        }
        flights = [
            flight | {"flight_icao": f"QAA{n}", "delayed": d}
            for n, d in enumerate(delays)
        ]
        response = {"feed": "schedules", "body": json.dumps({"response": flights})}
        metadata = {"payload_id": payload_id, "collected_at": at(seconds=payload_id)}
        write_raw_file(
            tmp_path,
            "provider_payloads",
            raw_table("provider_payloads", [response | metadata]),
        )
        report = job.run()
        checks = get_step_result(report, "checks")
        failed_checks = [name for name in checks if checks[name]["outcome"] == "fail"]
        total_flights = job.gold["quality_trends"].first().total_flights
        return failed_checks, get_step_result(report, "gold"), total_flights

    job = BatchRun(RawZone(spark, str(tmp_path)), str(tmp_path / "lake"), strict=True)
    assert run_batch(0, 0) == ([], {"quality_trends": 1}, 1)
    assert run_batch(1, 0, 2000) == (["delay_range", "gate_flights"], "blocked", 1)
    assert run_batch(2, *[0] * 17) == ([], {"quality_trends": 1}, 17)


def test_batch_job_ingests_notams_fuel_prices_and_terminal_forecasts(spark, tmp_path):
    bodies = [
        (
            "notams",
            [{"id": "A1", "text": "BIRDS"}, {"id": "A2", "text": "RWY 09 CLSD"}],
        ),
        ("notams", {"id": "A1", "text": "RWY 27 CLOSED"}),
        ("fuel", {"data": [{"date": "2025-01-02", "price": 1.5}, {"price": "n/a"}]}),
        ("fuel", {"data": [{"date": "2025-01-02", "price": "1.25"}]}),
        (
            "taf",
            [
                {"icaoId": "EAAA", "validTimeFrom": 60, "rawTAF": "TAF"},
                {"icaoId": "EBBB"},
            ],
        ),
    ]
    rows = [
        {"feed": feed, "subject": "EAAA", "body": json.dumps(body)}
        for feed, body in bodies
    ]
    write_raw_file(tmp_path, "provider_payloads", raw_table("provider_payloads", rows))
    job = FullBatchRun(RawZone(spark, str(tmp_path)), str(tmp_path / "lake"))
    pass_rates = get_step_result(job.run(), "quality")

    notices_df = job.gold["notice_summary"]
    prices_df = job.gold["fuel_price_series"]
    assert collect_sorted_tuples(notices_df, "notam_type", "notam_count") == [
        ("runway_closure", 2)
    ]
    assert collect_sorted_tuples(prices_df, "region", "price_per_litre") == [
        ("EU", 1.25)
    ]
    assert collect_sorted_tuples(
        job.silver_tables["weather_taf"], "station_icao", "valid_from"
    ) == [("EAAA", 60)]
    assert [pass_rates[name] for name in ("notams", "fuel", "weather_taf")] == [
        1,
        0.5,
        0.5,
    ]


def test_cli_lists_and_exports_queries(spark, tmp_path, awkward_dir, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(named_queries())

    cli.main(
        ["query", "status_mix", "--raw", awkward_dir, "--csv", f"{tmp_path}/out"], spark
    )
    (file,) = list_data_files(tmp_path)
    assert file.read_text().startswith("status,flight_count,")


def test_cli_runs_sql_against_lake_marts(spark, tmp_path, capsys):
    mart_df = create_small_df(spark, [("landed", 3)], "status string, flight_count int")
    Zone(spark, f"{tmp_path}/gold").table("delay_analysis").replace(mart_df)
    cli.main(
        ["sql", "SELECT status FROM gold_delay_analysis", "--lake", str(tmp_path)],
        spark,
    )
    assert "landed" in capsys.readouterr().out


def test_cli_runs_land_curate_and_stream_commands(spark, tmp_path, awkward_dir, capsys):
    landing_dir = f"{tmp_path}/landing"
    domain_args = ["--domains", "weather"]
    cli.main(
        [
            "land",
            "--raw",
            awkward_dir,
            "--out",
            landing_dir,
            "--hours",
            "1",
            *domain_args,
        ],
        spark,
    )
    cli.main(["curate", "--raw", landing_dir, "--out", f"{tmp_path}/curated"], spark)
    cli.main(
        ["stream", "routes", "--raw", awkward_dir, "--out", f"{tmp_path}/routes"], spark
    )
    assert Zone(spark, f"{tmp_path}/curated")["weather"].count() > 0
    assert "times_seen" in capsys.readouterr().out
