"""Data quality report with row counts, pass rate and freshness for each dataset."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmarts.functions.numbers import round_half_up
from flightmarts.operators.conform import create_small_df, union_all
from flightmarts.storage.files import Journal, utc_now


class Layers(NamedTuple):
    """A dataset's DataFrame for each layer. A missing layer is treated as empty.

    Bronze and quarantine may contain duplicates, so they are counted by distinct ``seq`` when
    that column is present.
    """

    bronze: DataFrame | None = None
    silver: DataFrame | None = None
    quarantine: DataFrame | None = None


def compute_quality_metrics(
    spark: SparkSession, datasets: Mapping[str, Layers]
) -> DataFrame:
    """Compute row counts, pass rate and freshness per dataset, plus an ``all`` rollup row.

    Valid rows superseded by a newer version are not failures, so the pass rate excludes them.
    """
    dataset_names = create_small_df(
        spark, [(name,) for name in datasets], "dataset string"
    )
    layer_dfs = [
        dataset_names.selectExpr(
            "*", "NULL AS layer", "NULL AS seq", "NULL AS collected_at"
        )
    ]
    for name, layers in datasets.items():
        for layer, df in layers._asdict().items():
            if df is not None:
                labels = (F.lit(name).alias("dataset"), F.lit(layer).alias("layer"))
                metric_columns = {
                    "collected_at" if layer == "silver" else "seq"
                }.intersection(df.columns)
                layer_dfs.append(df.select(*labels, *metric_columns))
    row_count = F.count_distinct("seq") + F.count_if(F.col("seq").isNull())
    layer_metrics = (
        union_all(layer_dfs)
        .groupBy("dataset", "layer")
        .agg(
            row_count.alias("size"),
            F.max("collected_at").cast("timestamp_ntz").alias("freshness"),
        )
    )
    bronze_count, silver_count, quarantine_count = (
        F.sum(F.when(F.col("layer") == layer, F.col("size")).otherwise(0))
        for layer in Layers._fields
    )
    return (
        layer_metrics.rollup("dataset")
        .agg(
            bronze_count.alias("bronze_rows"),
            silver_count.alias("silver_rows"),
            quarantine_count.alias("quarantined_rows"),
            round_half_up(
                F.try_divide(silver_count, silver_count + quarantine_count), 4
            ).alias("pass_rate"),
            F.max("freshness").alias("freshness"),
        )
        .fillna("all", ["dataset"])
    )


def write_quality_report(
    spark: SparkSession, datasets: Mapping[str, Layers], path: str
) -> DataFrame:
    """Write the per-dataset quality metrics to a new JSON file under ``path`` and return them."""
    metrics = compute_quality_metrics(spark, datasets)
    rows = sorted(metrics.collect())
    report = {"generated_at": utc_now(), "datasets": [row.asDict() for row in rows]}
    Journal(spark, path).append(report)
    return create_small_df(spark, rows, metrics.schema)
