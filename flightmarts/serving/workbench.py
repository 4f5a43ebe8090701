"""Ad hoc SQL for analysts over the ``gold_`` views."""

from typing import NamedTuple

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmarts.marts.gold import VIEW_PREFIX
from flightmarts.operators.conform import union_all
from flightmarts.operators.ranking import rank_top_n


class Leaderboard(NamedTuple):
    """A top-N query definition: source mart, subject column, flight count column and row limit."""

    mart: str
    subject: str
    flights: str
    size: int


LEADERBOARDS = {
    "busiest_airports": Leaderboard(
        "airport_metrics", "airport_icao", "total_flights", 15
    ),
    "busiest_airlines": Leaderboard(
        "airline_rankings", "airline_icao", "total_flights", 10
    ),
    "commonest_weather": Leaderboard(
        "weather_impact", "weather_condition", "flight_count", 8
    ),
}


def run_read_only_sql(spark: SparkSession, query: str) -> DataFrame:
    """Run a single read-only query and reject any other kind of statement.

    The SQL is wrapped in a subquery, so Spark's parser rejects anything that is not a query. This
    guards against mistakes; it is not a sandbox for untrusted users.
    """
    try:
        return spark.sql(f"SELECT * FROM (\n{query.rstrip().rstrip(';')}\n)")
    except ParseException as error:
        raise ValueError(
            f"expected a single read-only query: {error.getMessage()}"
        ) from error


def query_leaderboards(spark: SparkSession) -> DataFrame:
    """Run the standard top-N queries against the registered views and union the results."""

    def build_leaderboard(name: str, spec: Leaderboard) -> DataFrame:
        candidates_df = run_read_only_sql(
            spark,
            f"""SELECT {spec.subject} AS subject, {spec.flights} AS flights, avg_delay_minutes
                FROM {VIEW_PREFIX}{spec.mart}""",
        )
        top_n_df = rank_top_n(candidates_df, spec.size, [F.desc("flights"), "subject"])
        return top_n_df.select(
            F.lit(name).alias("board"), "rank", *candidates_df.columns
        )

    return union_all(
        build_leaderboard(name, spec) for name, spec in LEADERBOARDS.items()
    )
