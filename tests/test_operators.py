"""Tests comparing the generic operators with brute-force reference implementations."""

import math
import random
from collections import Counter, deque
from datetime import timedelta

import numpy
import pytest
from pyspark.sql import functions as F

from flightmarts.operators import joins, ordered
from flightmarts.operators.asof import asof_join
from flightmarts.operators.conform import conform_to_schema, create_small_df
from flightmarts.operators.fingerprint import fingerprint
from flightmarts.operators.graph import find_terminal_nodes, compute_reachability
from flightmarts.operators.ordered import OrderedGroups
from flightmarts.operators.percentiles import with_cumulative_counts, percentile
from flightmarts.operators.spatial import join_nearest_site, find_neighbours_within
from tests.support import (
    SMALL_PARTITION_SETTINGS,
    at,
    get_physical_plan,
    collect_sorted_tuples,
)


@pytest.fixture
def draw():
    return random.Random(11)


def test_ordered_group_scans_match_brute_force(spark, any_group_size, draw):
    keys = ["hot"] * 40 + [None] * 12 + ["a", "a", "b"]
    rows = [(key, n, draw.choice([None, None, None, n])) for n, key in enumerate(keys)]
    df = create_small_df(
        spark, draw.sample(rows, len(rows)), "key string, n int, value bigint"
    )

    scanned = OrderedGroups.of(df, ["key"], ["n"]).scan(
        place=ordered.row_number(),
        so_far=ordered.running_sum("value"),
        total=ordered.group_sum("value"),
        last=ordered.last_non_null("value"),
        following=ordered.next_non_null("value"),
        before=ordered.previous_row("value"),
    )

    expected = set()
    for key, n, value in rows:
        group = [(m, other) for other_key, m, other in rows if other_key == key]
        non_null = [other for _, other in group if other is not None]
        preceding = [v for v in non_null if v <= n]
        following = [v for v in non_null if v >= n]
        prior_rows = [(other,) for m, other in group if m < n]
        sums = (
            sum(preceding) if preceding else None,
            sum(non_null) if non_null else None,
        )
        nearest = (max(preceding, default=None), min(following, default=None))
        expected.add(
            (
                key,
                n,
                value,
                len(prior_rows) + 1,
                *sums,
                *nearest,
                [None, *prior_rows][-1],
            )
        )
    assert Counter(map(tuple, scanned.rows().collect())) == Counter(expected)


def test_skewed_group_is_split_into_slices_despite_tied_timestamps(spark, setting):
    for key, value in SMALL_PARTITION_SETTINGS.items():
        setting(key, value)
    df = spark.range(900).selectExpr("if(id % 3 = 0, -1, id) AS key", "0 AS time", "id")

    groups = OrderedGroups.of(df, ["key"], ["time", "id"])

    assert groups.whole.count() == 600
    assert (
        max(size for _, size in groups.sliced.groupBy("_slice").count().collect()) < 100
    )


def test_all_rows_are_sliced_when_too_many_groups_are_large(
    spark, setting, monkeypatch
):
    for key, value in SMALL_PARTITION_SETTINGS.items():
        setting(key, value)
    monkeypatch.setattr(ordered, "MAX_LISTED_GROUPS", 2)
    df = spark.range(62).selectExpr("id DIV 10 AS key", "id")

    groups = OrderedGroups.of(df, ["key"], ["id"]).scan(place=ordered.row_number())

    assert groups.whole is None
    assert collect_sorted_tuples(groups.rows(), "id", "place") == [
        (n, n % 10 + 1) for n in range(62)
    ]


@pytest.mark.parametrize("direction", ["backward", "forward", "nearest"])
def test_asof_join_matches_brute_force(spark, any_group_size, draw, direction):
    def generate_rows(indices):
        timestamps = [at(minutes=10 * step) for step in range(-15, 15)]
        return [
            (draw.choice(["a", "a", "b", None]), draw.choice([*timestamps, None]))
            for _ in indices
        ]

    left_rows = generate_rows(range(60))
    right_rows = set(generate_rows(range(25)))
    joined_df = asof_join(
        create_small_df(spark, left_rows, "key string, time timestamp_ntz"),
        create_small_df(spark, right_rows, "station string, seen timestamp_ntz"),
        keys=("key", "station"),
        times=("time", "seen"),
        alias="match",
        direction=direction,
        tolerance=timedelta(minutes=20),
    )

    def find_closest_time(key, time):
        low, high = {"backward": (-20, 0), "forward": (0, 20), "nearest": (-20, 20)}[
            direction
        ]
        candidates = [
            ts for station, ts in right_rows if key and time and ts and station == key
        ]
        in_tolerance = [
            ts for ts in candidates if low <= (ts - time).total_seconds() / 60 <= high
        ]
        return min(in_tolerance, key=lambda ts: (abs(ts - time), ts), default=None)

    actual = Counter(
        map(tuple, joined_df.select("key", "time", "match.seen").collect())
    )
    assert actual == Counter((*row, find_closest_time(*row)) for row in left_rows)


def test_percentile_interpolation_matches_numpy(spark, any_group_size, draw):
    samples = {
        "many": [draw.randrange(40) / 4 for _ in range(200)],
        "one": [3.0],
        "none": [],
    }
    rows = [
        (key, value) for key, values in samples.items() for value in [*values, None]
    ]
    histogram_df = (
        create_small_df(spark, rows, "key string, value double")
        .groupBy("key", "value")
        .count()
    )
    quantiles = (0.0, 0.5, 0.95, 1.0)

    result_df = (
        with_cumulative_counts(histogram_df, ["key"], "value", {"all": F.col("count")})
        .groupBy("key")
        .agg(F.array(*(percentile("value", "all", quantile) for quantile in quantiles)))
    )

    actual = dict(result_df.collect())
    assert actual.pop("none") == [None] * 4
    for key, percentiles in actual.items():
        assert percentiles == pytest.approx(numpy.quantile(samples[key], quantiles))


def reference_distance_km(a, b):
    def to_unit_vector(point):
        lat, lon = map(math.radians, point)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return 2 * 6371 * math.asin(math.dist(to_unit_vector(a), to_unit_vector(b)) / 2)


def make_sites_df(spark, sites):
    rows = [(code, *coords) for code, coords in sites.items()]
    return create_small_df(spark, rows, "site string, site_lat double, site_lon double")


def test_nearest_site_join_matches_brute_force(spark, draw):
    sites = {f"s{n:02}": (draw.uniform(-1, 1), draw.uniform(-1, 1)) for n in range(15)}
    sites["twin"] = sites["s03"]
    points = [(draw.uniform(-2, 2), draw.uniform(-2, 2)) for _ in range(300)]

    joined_df = join_nearest_site(
        create_small_df(
            spark, [*points, (None, 0.0), (1e300, 0.0)], "lat double, lon double"
        ),
        make_sites_df(spark, sites),
        latitude=F.col("lat"),
        longitude=F.col("lon"),
        radius_km=F.lit(65.0),
        box_degrees=0.5,
        alias="nearest",
    )

    def find_nearest(point):
        in_bbox = (
            code
            for code in sites
            if max(abs(numpy.subtract(sites[code], point))) <= 0.5
        )
        distance, code = min(
            ((reference_distance_km(sites[c], point), c) for c in in_bbox),
            default=(99, None),
        )
        return code if distance < 65 else None

    actual = {
        (row.lat, row.lon): row.nearest and row.nearest.site
        for row in joined_df.collect()
    }
    assert actual == {
        (None, 0.0): None,
        (1e300, 0.0): None,
        **{p: find_nearest(p) for p in points},
    }


def test_finds_neighbours_across_pole_and_antimeridian(spark, draw):
    polar = [(draw.uniform(88, 90), draw.uniform(-180, 180)) for _ in range(20)]
    pacific = [
        (draw.uniform(-1, 1), draw.choice([-1, 1]) * draw.uniform(178, 180))
        for _ in polar
    ]
    sites = {f"s{n}": coords for n, coords in enumerate(polar + pacific)}

    pairs = collect_sorted_tuples(
        find_neighbours_within(make_sites_df(spark, sites), 150), "site", "neighbour"
    )

    nearby_pairs = (
        (a, b)
        for a in sites
        for b in sites
        if reference_distance_km(sites[a], sites[b]) <= 150
    )
    assert pairs == sorted((a, b) for a, b in nearby_pairs if a != b)


def test_reachability_matches_bfs_from_every_node(spark, draw):
    edges = {(draw.randrange(150), draw.randrange(150)) for _ in range(600)} | {
        (900, 901)
    }

    reachability_df = compute_reachability(
        create_small_df(spark, edges, "source int, target int")
    )

    expected = []
    for start in sorted({node for edge in edges for node in edge}):
        hops, queue = {start: 0}, deque([start])
        while queue:
            node = queue.popleft()
            for source, target in edges:
                if source == node and target not in hops:
                    hops[target] = hops[node] + 1
                    queue.append(target)
        expected.append(
            (start, len(hops) - 1, sum(hops.values()), max(hops.values()) or None)
        )
    assert collect_sorted_tuples(reachability_df) == expected


def test_finds_terminal_node_of_each_path(spark):
    edges = [(node, min(node + 1, 20)) for node in range(21)] + [(30, 30), (31, 5)]
    terminals_df = find_terminal_nodes(
        create_small_df(spark, edges, "node int, next int")
    )
    assert dict(terminals_df.collect()) == {
        **dict.fromkeys([*range(21), 31], 20),
        30: 30,
    }


def test_fingerprint_depends_on_content_but_not_row_order(spark):
    def compute_digest(rows, num_partitions=1):
        df = create_small_df(spark, rows, "a string, b string, t timestamp_ntz")
        return fingerprint(df.repartition(num_partitions)).digest

    first = ("x", None, at())
    second = ("y", "z", None)
    assert compute_digest([first, second]) == compute_digest(
        [second, first], num_partitions=3
    )
    variants = (
        [first],
        [first] * 3,
        [(None, "x", at())],
        [("x", None, at(microseconds=1))],
        [],
    )
    assert len(set(map(compute_digest, variants))) == len(variants)


def test_conform_to_schema_adds_drops_and_casts_columns(spark):
    df = create_small_df(
        spark,
        [("6+", "2025-03-29T01:00:00+01:00", 2**40, True), ("7.5", "soon", 3, False)],
        "number string, time string, count bigint, extra boolean",
    )
    conformed_df = conform_to_schema(
        df, "count int, number double, time timestamp_ntz, missing date"
    )
    assert collect_sorted_tuples(conformed_df) == [
        (None, None, at(), None),
        (3, 7.5, None, None),
    ]


@pytest.mark.parametrize(("max_bytes", "broadcasts"), [(10_000, True), (1_000, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, setting, max_bytes, broadcasts
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup_df = spark.range(10).selectExpr("id", "repeat('x', 100) AS name")

    joined_df = spark.range(100).join(
        joins.broadcast_if_small(lookup_df, max_bytes), "id", "left"
    )

    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == broadcasts
    assert joined_df.where("name IS NOT NULL").count() == 10
