"""Airport marts from external sources: official passenger statistics and NOTAMs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRAILING_MONTHS = 12


def official_traffic(monthly: DataFrame, airports: DataFrame) -> DataFrame:
    """Rank airports by official passenger count over the trailing year.

    The window ends at the latest month published by any airport and includes the same month of
    the previous year, so it spans thirteen months.
    """
    month = F.col("month_start")
    latest_month = F.col("published_until")
    in_trailing_year = month >= F.add_months(latest_month, -TRAILING_MONTHS)
    in_latest_year = F.year(month) == F.year(latest_month)
    metrics = (
        monthly.withColumn(
            "published_until", monthly.agg(F.max("month_start")).scalar()
        )
        .groupBy("airport_icao")
        .agg(
            F.max(month).alias("latest_month"),
            F.sum(F.when(in_trailing_year, F.col("passengers"))).alias(
                "passengers_12m"
            ),
            F.sum(F.when(in_latest_year, F.col("passengers"))).alias("passengers_ytd"),
            F.count("*").alias("months_reported"),
        )
        .where(F.col("passengers_12m").isNotNull())
    )
    airport_lookup = airports.selectExpr(
        "airport_icao", "airport_name", "iso_country AS country"
    )
    # An unpartitioned window is safe here: there is only one row per airport.
    rank = F.row_number().over(Window.orderBy(F.desc("passengers_12m"), "airport_icao"))
    return metrics.join(airport_lookup, "airport_icao", "left").select(
        *airport_lookup.columns, *metrics.columns[1:], rank.alias("official_rank")
    )


def notice_summary(notices: DataFrame) -> DataFrame:
    """Aggregate NOTAM counts and known validity ranges by airport and type, including expired."""
    return notices.groupBy("icao_location", "notam_type").agg(
        F.count("*").alias("notam_count"),
        F.max("collected_at").alias("latest_notam"),
        F.min("valid_from").alias("earliest_valid_from"),
        F.max("valid_to").alias("latest_valid_to"),
    )
