"""Delay propagation across aircraft rotations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmarts.functions.delays import is_cancelled, is_late
from flightmarts.functions.times import hours
from flightmarts.operators.ordered import (
    OrderedGroups,
    group_sum,
    last_non_null,
    previous_row,
    row_number,
)

# A longer gap between scheduled departures allows time to recover, so it ends the delay chain.
MAX_TURNAROUND_HOURS = 12


def build_delay_chains(fact_flights: DataFrame) -> DataFrame:
    """Link each late leg to the root flight of its delay chain.

    A late leg extends a chain if the aircraft's previous leg was also late, arrived at this leg's
    departure airport and was scheduled at most ``MAX_TURNAROUND_HOURS`` earlier. Chains are
    contiguous in a sorted rotation, so forward-filling the root flight id finds chains of any
    length without iterating.
    """
    legs = fact_flights.where(
        (F.col("registration") != "")
        & F.col("scheduled_departure").isNotNull()
        & ~is_cancelled().eqNullSafe(True)
    ).select(
        "flight_id",
        "registration",
        "airline_icao",
        "delay_minutes",
        "departure_icao",
        "arrival_icao",
        "scheduled_departure",
        is_late().alias("late"),
    )
    previous_leg = F.col("before")
    turnaround = F.col("scheduled_departure") - previous_leg["scheduled_departure"]
    continues_chain = (
        previous_leg["late"]
        & (previous_leg["arrival_icao"] == F.col("departure_icao"))
        & (turnaround <= hours(MAX_TURNAROUND_HOURS))
    )
    root_id = F.when(~continues_chain.eqNullSafe(True), F.col("flight_id"))
    chains = (
        OrderedGroups.of(legs, ["registration"], ["scheduled_departure", "flight_id"])
        .scan(before=previous_row("late", "arrival_icao", "scheduled_departure"))
        .transform(lambda df: df.where("late"))
        .scan(root_flight_id=last_non_null(root_id))
        .scan(
            within=["root_flight_id"],
            place=row_number(),
            chain_legs=group_sum(F.lit(1)),
            chain_delay_minutes=group_sum("delay_minutes"),
        )
    )
    return chains.rows().select(
        "flight_id",
        "registration",
        "airline_icao",
        "delay_minutes",
        "root_flight_id",
        (F.col("place") - 1).cast("int").alias("depth"),
        F.col("chain_legs").cast("int"),
        "chain_delay_minutes",
    )


def airline_recovery(chains: DataFrame) -> DataFrame:
    """Rank airlines by the mean length of the delay chains they originate, shortest first.

    Only root legs are needed because they already hold the totals for their chain.
    """
    propagated_minutes = F.col("chain_delay_minutes") - F.col("delay_minutes")
    airline_stats = (
        chains.where("depth = 0 AND airline_icao IS NOT NULL")
        .groupBy("airline_icao")
        .agg(
            F.count("*").alias("disruptions"),
            F.avg("chain_legs").alias("avg_late_legs"),
            F.max("chain_legs").alias("max_late_legs"),
            (F.sum(propagated_minutes) / F.sum("chain_delay_minutes")).alias(
                "knock_on_share"
            ),
        )
    )
    # An unpartitioned window is safe here because there is only one row per airline.
    return airline_stats.withColumn(
        "recovery_rank", F.rank().over(Window.orderBy("avg_late_legs"))
    )
