"""Fallback marts built directly from Silver flights when the warehouse has not been built."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmarts.functions.delays import average_delay, is_operated, on_time_rate
from flightmarts.operators.conform import union_all
from flightmarts.session import map_concurrently
from flightmarts.storage.scratch import truncate_lineage
from flightmarts.storage.table import Zone

VIEW_PREFIX = "fallback_"


def compute_fallback_marts(silver_flights: DataFrame) -> DataFrame:
    """Compute delay metrics by ``mart`` and ``group_key`` for all four marts in one pass.

    The airport and airline marts cover operated flights only; the status and hour marts cover all.
    """
    groupings = {
        "airport": F.col("departure_icao"),
        "airline": F.col("airline_icao"),
        "status": F.col("status"),
        "hour": F.substring(F.col("scheduled_departure").cast("string"), 1, 13),
    }
    group_keys = F.create_map(
        *(part for item in groupings.items() for part in map(F.lit, item))
    )
    metrics = (
        silver_flights.select("*", F.explode(group_keys).alias("mart", "group_key"))
        .where(F.col("mart").isin("status", "hour") | is_operated())
        .groupBy("mart", "group_key")
        .agg(
            F.count("*").alias("total_flights"),
            average_delay().alias("avg_delay_minutes"),
            F.min("delay_minutes").alias("min_delay_minutes"),
            F.max("delay_minutes").alias("max_delay_minutes"),
            on_time_rate().alias("on_time_rate"),
        )
    )
    rank_window = Window.partitionBy("mart").orderBy(
        F.asc_nulls_last("avg_delay_minutes"), F.asc_nulls_last("group_key")
    )
    is_ranked = (F.col("mart") == "airline") & F.col("avg_delay_minutes").isNotNull()
    return metrics.withColumn(
        "rank", F.when(is_ranked, F.row_number().over(rank_window))
    )


def build_fallback_marts(silver_flights: DataFrame, gold: Zone) -> DataFrame:
    """Write each non-empty mart, register it as ``fallback_<mart>`` and return their union."""
    metrics = truncate_lineage(compute_fallback_marts(silver_flights))
    non_empty_marts = [row.mart for row in metrics.select("mart").distinct().collect()]

    def publish_mart(mart: str) -> DataFrame:
        mart_df = gold.table(VIEW_PREFIX + mart).replace(
            metrics.where(F.col("mart") == mart)
        )
        mart_df.createOrReplaceTempView(VIEW_PREFIX + mart)
        return mart_df

    return union_all(
        [
            metrics.limit(0),
            *map_concurrently(gold.spark, non_empty_marts, publish_mart).values(),
        ]
    )
