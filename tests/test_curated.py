"""Tests for the landing and curated zones."""

from datetime import date

import pytest

from flightmarts.curated.domains import DOMAINS
from flightmarts.curated.landing import export_recent
from flightmarts.curated.zone import curate, run_curation
from flightmarts.sources.raw import RawZone
from tests.support import (
    TASK_BYTES_SETTING,
    at,
    list_data_files,
    write_raw_file,
    raw_table,
    get_shuffle_columns,
    collect_sorted_tuples,
    written_frames,
)


def observation(seq, hours, observed_at="2025-03-29"):
    metadata = {"seq": seq, "collected_at": at(hours)}
    return metadata | {"station_icao": "EAAA", "observed_at": observed_at}


def test_landing_is_append_only_and_curation_removes_duplicates(spark, tmp_path):
    flights = [
        {"data_source": "schedule", "collected_at": at(hours)} for hours in (0, 28, 30)
    ]
    write_raw_file(
        tmp_path / "raw", "flight_reports", raw_table("flight_reports", flights)
    )
    raw_zone = RawZone(spark, str(tmp_path / "raw"))
    landing_dir = tmp_path / "landing"

    for _ in range(2):
        report_df = export_recent(
            raw_zone, str(landing_dir), ["schedules", "movements"], lookback_hours=2
        )

    assert collect_sorted_tuples(report_df, "domain", "records") == [
        ("movements", 0),
        ("schedules", 2),
    ]
    assert [domain_dir.name for domain_dir in landing_dir.iterdir()] == ["schedules"]
    assert len(list_data_files(landing_dir / "schedules" / "dt=2025-03-30")) == 2

    for _ in range(2):
        tables = run_curation(spark, str(landing_dir), str(tmp_path / "curated"))

    assert sorted(tables) == ["daily_traffic", "fact_schedules"]
    traffic_df = spark.table("curated_daily_traffic")
    assert collect_sorted_tuples(traffic_df, "partition_date", "flights") == [
        (date(2025, 3, 30), 1)
    ]


def test_curation_overwrites_only_affected_partitions_even_if_left_empty(
    spark, tmp_path
):
    def write_and_curate(dir_name, *rows):
        write_raw_file(
            tmp_path / dir_name, "weather_reports", raw_table("weather_reports", rows)
        )
        weather_df = run_curation(
            spark, str(tmp_path / dir_name), str(tmp_path / "curated")
        )["weather"]
        return [seq for (seq,) in collect_sorted_tuples(weather_df, "seq")]

    assert write_and_curate("history", observation(1, -48, "2025-03-27")) == [1]
    assert write_and_curate("recent", observation(2, 0)) == [1, 2]
    assert write_and_curate(
        "recent", observation(3, 24, " 2025-03-29T01:00:00+01:00")
    ) == [1, 3]


def test_partial_day_load_preserves_existing_rows_and_upserts_revisions(
    spark, tmp_path
):
    def write_and_curate(dir_name, *rows, days=()):
        write_raw_file(
            tmp_path / dir_name, "weather_reports", raw_table("weather_reports", rows)
        )
        tables = run_curation(
            spark, str(tmp_path / dir_name), str(tmp_path / "curated"), days=days
        )
        return [seq for (seq,) in collect_sorted_tuples(tables["weather"], "seq")]

    assert write_and_curate("morning", observation(1, 1)) == [1]
    assert write_and_curate("evening", observation(2, 20, "2025-03-29T19:00:00")) == [
        1,
        2,
    ]
    later_observations = (observation(3, 50), observation(4, 99, "2025-04-02"))
    assert write_and_curate(
        "revision", *later_observations, days=[date(2025, 3, 31)]
    ) == [2, 3]
    assert write_and_curate("morning") == [2, 3]


def test_rows_are_deduplicated_and_partitioned_by_date_in_one_shuffle(spark, tmp_path):
    reports = [{"icao24": f"a{n}", "collected_at": at(n)} for n in range(72)]
    write_raw_file(tmp_path, "position_reports", raw_table("position_reports", reports))

    for _ in range(2):
        with written_frames() as written_dfs:
            positions_df = run_curation(
                spark, str(tmp_path), str(tmp_path / "curated")
            )["fact_positions"]

        assert [len(get_shuffle_columns(df, "latitude")) for df in written_dfs] == [1]
        assert (positions_df.count(), len(positions_df.inputFiles())) == (72, 3)


@pytest.mark.parametrize(
    ("name", "odd_time"), [("positions", None), ("schedules", at(-(10**6)))]
)
def test_partitioning_by_day_preserves_results_for_edge_case_input(
    spark, tmp_path, setting, name, odd_time
):
    setting(TASK_BYTES_SETTING, "4k")
    domain = DOMAINS[name]
    edge_case_reports = [
        {
            "icao24": code,
            "callsign": code,
            "collected_at": collected_at,
            "data_source": "schedule",
        }
        for code in (None, "", " ", "a1", " a1", "A1")
        for collected_at in (odd_time, at(0), at(0), at(24, microseconds=-1), at(24))
    ]
    for index, reports in enumerate([[], edge_case_reports, edge_case_reports]):
        write_raw_file(tmp_path, domain.raw_table, raw_table(domain.raw_table, reports))
        expected = collect_sorted_tuples(
            curate(name, RawZone(spark, str(tmp_path)).table(domain.raw_table))
        )
        for zone in ("kept", f"new-{index}"):
            tables = run_curation(spark, str(tmp_path), str(tmp_path / zone), [name])
            assert collect_sorted_tuples(tables[domain.curated_table]) == expected


def test_curation_raises_when_source_has_no_domains(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_curation(spark, str(tmp_path), str(tmp_path / "curated"))
