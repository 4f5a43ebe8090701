"""Silver tables for published airline routes and official monthly passenger statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.times import parse_month
from flightmarts.silver.dataset import Dataset


class Routes(Dataset):
    """One row per airline, origin and destination. A null airline is a distinct key value."""

    name = "routes"
    keys = ("airline", "origin", "destination")
    quarantine_reason = "missing origin/destination or same origin/dest"

    def is_valid(self) -> Column:
        return F.col("origin") != F.col("destination")

    def clean(self, valid_df: DataFrame) -> DataFrame:
        return valid_df.select(*self.keys, "stops", "equipment", "collected_at", "seq")


class OfficialPassengers(Dataset):
    """The latest passenger count per airport and month. A revision may retract it with a null."""

    name = "official_passengers"
    keys = ("airport_icao", "month_start")
    quarantine_reason = "missing airport or a period that is not a month"

    def parse(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.withColumn("month_start", parse_month("report_month"))

    def is_valid(self) -> Column:
        return F.col("airport_icao").isNotNull() & F.col("month_start").isNotNull()

    def clean(self, valid_df: DataFrame) -> DataFrame:
        return valid_df.select(*self.keys, "passengers", "collected_at", "seq")
