"""CSV and JSON exports for consumers outside Spark."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.times import MICROSECOND_TIMESTAMP_FORMAT
from flightmarts.operators.ordered import OrderedGroups, running_sum
from flightmarts.storage.files import Folder
from flightmarts.storage.scratch import truncate_lineage

ITEMS_PER_DOCUMENT = 10_000
BYTES_PER_DOCUMENT = 4 * 1024 * 1024

# RFC 4180 quoting. Whitespace is preserved; empty strings are written as "" to differ from null.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": MICROSECOND_TIMESTAMP_FORMAT,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header to a new directory, quoting commas, quotes and line breaks."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def write_json_documents(
    items_df: DataFrame,
    path: str,
    brackets: str,
    items_per_document: int = ITEMS_PER_DOCUMENT,
    bytes_per_document: int = BYTES_PER_DOCUMENT,
) -> tuple[int, list[str]]:
    """Paginate a column of JSON fragments, in order, into files of one array or object each.

    ``brackets`` is ``"[]"`` or ``"{}"``. A new document starts after the item that reaches either
    the item limit or the byte limit. Returns the item count and the file names.
    """
    # Weight each item by the larger of its byte and item limit fractions, scaled to integers.
    item_bytes = F.octet_length("item").cast("bigint")
    weight = F.greatest(item_bytes * items_per_document, F.lit(bytes_per_document))
    capacity = items_per_document * bytes_per_document
    pagination_cols = {"place": F.monotonically_increasing_id(), "share": weight}
    indexed_df = truncate_lineage(items_df.toDF("item").withColumns(pagination_cols))
    item_count, total_weight = indexed_df.agg(F.count("*"), F.sum("share")).first()
    output_dir = Folder(items_df.sparkSession, path)
    if item_count == 0:
        output_dir.write_text("page-00000.json", brackets)
        return 0, ["page-00000.json"]

    paged_df = indexed_df.withColumn("page", F.lit(0))
    if total_weight > capacity:
        cumulative_df = (
            OrderedGroups.of(indexed_df, [], ["place"])
            .scan(filled=running_sum("share"))
            .rows()
        )
        paged_df = cumulative_df.withColumn(
            "page", F.expr(f"(filled - share) DIV {capacity}")
        )
    sorted_items = F.sort_array(F.collect_list(F.struct("place", "item")))["item"]
    document = F.concat(
        F.lit(brackets[0]), F.array_join(sorted_items, ","), F.lit(brackets[1])
    )
    documents_df = (
        paged_df.groupBy("page").agg(document.alias("document")).orderBy("page")
    )
    documents_df.select("document").write.option("maxRecordsPerFile", 1).text(path)
    return item_count, _rename_part_files(output_dir)


def _rename_part_files(folder: Folder) -> list[str]:
    def parse_part_indices(name: str) -> list[int]:
        return [int(index) for index in re.match(r"part-(\d+)-.*c(\d+)", name).groups()]

    part_files = sorted(
        (name for name in folder.names() if folder.size(name) > 0),
        key=parse_part_indices,
    )
    page_files = [f"page-{index:05d}.json" for index in range(len(part_files))]
    for part_file, page_file in zip(part_files, page_files, strict=True):
        folder.rename(part_file, page_file)
    return page_files
