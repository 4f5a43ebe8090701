"""Views exposed to SQL users, and the catalog that describes them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmarts.marts.gold import register_marts
from flightmarts.operators.conform import create_small_df
from flightmarts.storage.lake import Lake
from flightmarts.warehouse.star import build_table_inventory

# Columns stored for the station pages but excluded from the SQL views.
PAGE_DETAILS = {"weather": ("dewpoint_c", "wind_dir_deg", "gust_kt", "raw_metar")}

_COLUMNS_SCHEMA = """
    table_name string,
    columns array<struct<column_no: int, column_name: string, data_type: string,
                         is_nullable: boolean>>
"""


def register_lake_views(lake: Lake) -> dict[str, DataFrame]:
    """Register the stored warehouse tables and marts as temp views and return them by name."""
    views = {
        name: df.drop(*PAGE_DETAILS.get(name, ()))
        for name, df in lake.warehouse.items()
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views | register_marts(lake.gold)


def catalog(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its name, layer, row count and ordered ``columns``."""
    table_schemas = [
        (
            name,
            [
                (position, field.name, field.dataType.simpleString(), field.nullable)
                for position, field in enumerate(df.schema, 1)
            ],
        )
        for name, df in tables.items()
    ]
    counts_df = build_table_inventory(tables)
    columns_df = F.broadcast(
        create_small_df(counts_df.sparkSession, table_schemas, _COLUMNS_SCHEMA)
    )
    return counts_df.join(columns_df, "table_name")
