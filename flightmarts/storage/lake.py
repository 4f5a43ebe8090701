"""Storage locations of the data lake's tables and reports."""

from pyspark.sql import SparkSession

from flightmarts.storage.files import Journal
from flightmarts.storage.table import Zone


class Lake:
    """The data lake layers under ``path``, written by jobs and read by exports."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.silver_tables = Zone(spark, f"{path}/silver")
        self.warehouse = Zone(spark, f"{path}/warehouse")
        self.gold = Zone(spark, f"{path}/gold")
        self.run_reports = Journal(spark, f"{path}/reports/runs")
        self.quality_path = f"{path}/reports/quality"
        self.quality_reports = Journal(spark, self.quality_path)
