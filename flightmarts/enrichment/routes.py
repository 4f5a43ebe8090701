"""Build each callsign's route history and use it to fill in missing route endpoints.

A callsign's anchor is the airport and time of its last sighting. A sighting at another airport
records an origin-destination pair, unless the anchor's TTL has expired. Every sighting renews the
anchor except an approach to the anchor airport within the TTL, because circling there gives no
information about when the aircraft last departed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.enrichment.legs import format_route
from flightmarts.functions.columns import first_matching_label
from flightmarts.functions.text import normalise_code
from flightmarts.functions.times import hours
from flightmarts.operators.asof import asof_join
from flightmarts.operators.dealing import apply_partitioned_by_keys
from flightmarts.operators.dedup import keep_first
from flightmarts.operators.graph import find_terminal_nodes
from flightmarts.operators.joins import broadcast_if_small
from flightmarts.operators.ordered import OrderedGroups, previous_non_null, previous_row
from flightmarts.storage.scratch import truncate_lineage

ANCHOR_TTL_HOURS = 12

SIGHTING_COLUMNS = ("callsign", "collected_at", "seq", "airport", "arriving")


def sightings(legs: DataFrame) -> DataFrame:
    """Extract sightings: reports that have both a callsign and a matched airport."""
    candidates = legs.select(
        normalise_code("callsign").alias("callsign"),
        "collected_at",
        "seq",
        F.coalesce("route_origin", "route_destination").alias("airport"),
        (F.col("phase") == "arriving").alias("arriving"),
    )
    return candidates.where((F.col("callsign") != "") & F.col("airport").isNotNull())


def sessionise_sightings(distinct_sightings: DataFrame) -> DataFrame:
    """Add a session key (``stay``) and, where a sighting completes a route, its ``origin``.

    The input must be deduplicated. A session is a sighting that is certain to renew the anchor,
    plus the approaches that follow it, keyed by that sighting's ``collected_at`` and ``seq``.
    Sessions are assigned with window functions, so no callsign has to be scanned in a single task.
    """
    event_time = F.col("collected_at")
    previous = F.col("before")
    is_within_ttl = ~_has_expired(previous["collected_at"], event_time)
    airport_changed = F.col("airport") != previous["airport"]
    continues_session = (
        F.col("arriving") & ~airport_changed & is_within_ttl
    ).eqNullSafe(True)
    new_session_key = F.when(~continues_session, F.struct("collected_at", "seq"))
    sessions = (
        OrderedGroups.of(distinct_sightings, ["callsign"], ["collected_at", "seq"])
        .scan(before=previous_row("airport", "collected_at"))
        .scan(earlier_stay=previous_non_null(new_session_key))
        .rows()
        .withColumn("stay", F.coalesce(new_session_key, "earlier_stay"))
        .withColumn(
            "left_stay", F.when(airport_changed & is_within_ttl, F.col("earlier_stay"))
        )
    )
    with_anchor_time = _add_last_anchor_time(truncate_lineage(sessions))
    origin = F.when(
        ~_has_expired(F.col("anchored_at"), event_time), previous["airport"]
    )
    return with_anchor_time.select(*SIGHTING_COLUMNS, "stay", origin.alias("origin"))


def count_route_pairs(
    sessionised_sightings: DataFrame, *extra_group_cols: Column
) -> DataFrame:
    """Count origin-destination pairs per callsign and record each pair's first sighting.

    ``extra_group_cols`` adds grouping columns, such as the date.
    """
    first_sighting = F.min(F.struct("collected_at", "seq"))
    return (
        sessionised_sightings.where(F.col("origin").isNotNull())
        .groupBy(
            "callsign",
            "origin",
            F.col("airport").alias("destination"),
            *extra_group_cols
        )
        .agg(
            F.count("*").alias("times_seen"),
            first_sighting["collected_at"].alias("first_seen_at"),
            first_sighting["seq"].alias("first_seq"),
        )
    )


def resolve_routes(legs: DataFrame, route_pairs: DataFrame) -> DataFrame:
    """Fill in each leg's missing endpoints from its callsign's most frequent matching route.

    A leg has an origin, a destination or neither. The best route for each case is precomputed per
    callsign, so a report matches at most one row and the join cannot fan out. The route label and
    source are derived from the endpoints, so they are not carried through the join.
    """
    origin = F.col("origin")
    destination = F.col("destination")
    unknown = F.lit(None).cast("string")
    key_variants = [
        F.struct(known_origin.alias("_origin"), known_destination.alias("_destination"))
        for known_origin, known_destination in (
            (origin, unknown),
            (unknown, destination),
            (unknown, unknown),
        )
    ]
    join_keys = ["_callsign", "_origin", "_destination"]

    def select_top_routes(df: DataFrame) -> DataFrame:
        exploded = df.select("*", F.inline(F.array(*key_variants)))
        return keep_first(
            exploded, join_keys, [F.desc("times_seen"), "first_seen_at", "first_seq"]
        )

    top_routes = apply_partitioned_by_keys(
        route_pairs.withColumnRenamed("callsign", "_callsign"),
        ["_callsign"],
        select_top_routes,
    )
    join_conditions = [
        F.col("_own_callsign") == F.col("_callsign"),
        F.col("route_origin").eqNullSafe(F.col("_origin")),
        F.col("route_destination").eqNullSafe(F.col("_destination")),
    ]
    resolved_origin = F.coalesce(origin, "route_origin")
    resolved_destination = F.coalesce(destination, "route_destination")
    source_rules = [
        ("typical", origin.isNotNull()),
        ("estimated", F.coalesce(resolved_origin, resolved_destination).isNotNull()),
    ]
    resolved_cols = {
        "route_origin": resolved_origin,
        "route_destination": resolved_destination,
        "route": format_route(resolved_origin, resolved_destination),
        "route_source": first_matching_label(source_rules, otherwise="none"),
    }
    route_lookup = broadcast_if_small(
        top_routes.select(*join_keys, origin, destination)
    )
    return (
        legs.withColumn("_own_callsign", normalise_code("callsign"))
        .join(route_lookup, join_conditions, "left")
        .withColumns(resolved_cols)
        .select(*legs.columns)
    )


def _has_expired(anchored_at: Column, event_time: Column) -> Column:
    return event_time > anchored_at + hours(ANCHOR_TTL_HOURS)


def _add_last_anchor_time(sessions: DataFrame) -> DataFrame:
    """Add ``anchored_at``, the last anchor renewal time in the preceding session (``left_stay``).

    This is the session's start time, unless the session lasted longer than the anchor TTL.
    """
    session_start = F.col("left_stay.collected_at")
    expired = sessions.where(_has_expired(session_start, F.col("before.collected_at")))
    if expired.isEmpty():
        return sessions.withColumn("anchored_at", session_start)
    long_sessions = sessions.join(
        expired.select(F.col("left_stay").alias("stay")), "stay", "left_semi"
    )
    last_renewals = broadcast_if_small(_get_last_anchor_renewals(long_sessions))
    return sessions.join(last_renewals, "left_stay", "left").withColumn(
        "anchored_at", F.coalesce("renewed_at", session_start)
    )


def _get_last_anchor_renewals(long_sessions: DataFrame) -> DataFrame:
    """Return the last anchor renewal time for each session longer than the TTL.

    The first approach after an anchor expires renews it, forming a chain from the session start.
    """
    event_times = truncate_lineage(
        long_sessions.select("stay", "collected_at").distinct()
    )
    expiry = (
        F.col("collected_at")
        + hours(ANCHOR_TTL_HOURS)
        + F.expr("INTERVAL 1 MICROSECOND")
    )
    with_next_renewal = asof_join(
        event_times,
        event_times,
        keys=("stay", "stay"),
        times=(expiry, "collected_at"),
        alias="renewal",
        direction="forward",
    )
    next_time = F.coalesce("renewal.collected_at", "collected_at").alias("collected_at")
    edges = with_next_renewal.select(
        F.struct("stay", "collected_at").alias("node"),
        F.struct("stay", next_time).alias("next"),
    )
    return (
        find_terminal_nodes(edges)
        .where("node.collected_at = node.stay.collected_at")
        .selectExpr("node.stay AS left_stay", "end.collected_at AS renewed_at")
    )
