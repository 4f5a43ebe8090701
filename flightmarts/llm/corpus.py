"""Corpus table access and document keys.

Operators read ``doc_id`` and ``text`` and ignore all other columns, regardless of name. IDs may
be null or duplicated, so intermediate results identify a document by ``KEY_COLUMNS``: its ID and
a hash of its text. Rows with the same key are treated as duplicates and get the same result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmarts.operators.joins import broadcast_if_small

KEY_COLUMNS = ["doc_rank", "text_key"]

NULL_ID_RANK = 2**63 - 1


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` under ``base_path``."""
    return spark.read.parquet(f"{base_path.rstrip('/')}/{name}.parquet")


def to_keyed_documents(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``KEY_COLUMNS`` and ``text``, replacing null text with an empty string.

    ``doc_rank`` sorts in ID order, with null IDs last.
    """
    rank, text_key = _build_key_columns(documents)
    return documents.select(
        F.col("doc_id").cast("bigint"),
        rank.alias("doc_rank"),
        text_key.alias("text_key"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def doc_id_from_key() -> Column:
    """Reconstruct ``doc_id`` from ``KEY_COLUMNS``."""
    return F.when(F.col("text_key").bitwiseAND(1) == 0, F.col("doc_rank")).alias(
        "doc_id"
    )


def semi_join_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose key is in ``keys``, preserving all columns."""
    return _filter_by_key(documents, keys, "left_semi")


def anti_join_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose key is not in ``keys``, preserving all columns."""
    return _filter_by_key(documents, keys, "left_anti")


def estimate_text_bytes(documents: DataFrame, row_overhead: int = 0) -> int:
    """Return the total UTF-8 text size in bytes, plus ``row_overhead`` bytes per row."""
    row_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + row_overhead
    )
    return documents.agg(F.sum(row_bytes)).first()[0] or 0


def _build_key_columns(documents: DataFrame) -> tuple[Column, Column]:
    """Build the document rank and a text hash whose lowest bit flags a null ID."""
    doc_id = documents["doc_id"].cast("bigint")
    text_hash = F.hash(F.coalesce(documents["text"], F.lit("")))
    text_key = text_hash.bitwiseAND(-2).bitwiseOR(doc_id.isNull().cast("int"))
    return F.coalesce(doc_id, F.lit(NULL_ID_RANK)), text_key


def _filter_by_key(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    join_keys = broadcast_if_small(keys.select(*KEY_COLUMNS))
    rank, text_key = _build_key_columns(documents)
    return documents.join(
        join_keys, [rank == join_keys.doc_rank, text_key == join_keys.text_key], how
    )
