"""Route bus messages to datasets and parse their payloads.

The bus has few topics, so several record types share a topic and are identified by ``_kind``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.columns import with_pushdown_barrier, first_matching_label
from flightmarts.functions.json_values import (
    allow_duplicate_json_keys,
    as_type,
    parse_object,
)
from flightmarts.functions.text import lookup_label, non_empty
from flightmarts.operators.conform import to_schema
from flightmarts.sources.schemas import BUS_RECORD_SCHEMAS

METADATA_TOPIC = "collect-meta"

# Maps record kind to dataset for each shared topic. Unmapped kinds fall back to the topic name.
SHARED_TOPICS = {
    "weather": {"taf": "weather_taf", "forecast": "weather_forecast"},
    "reference": {
        "airport": "airports",
        "route": "routes",
        "aircraft": "aircraft",
        "emission": "emissions",
        "holiday": "holidays",
    },
}

# Maps topic to dataset for the topics that predate the shared weather topic.
LEGACY_TOPICS = {
    "metar": "weather",
    "taf": "weather_taf",
    "forecast": "weather_forecast",
}


def route_messages(messages_df: DataFrame, datasets: Sequence[str] = ()) -> DataFrame:
    """Return data messages tagged with their ``dataset``, optionally filtered to ``datasets``."""
    if not datasets:
        return with_dataset(messages_df).where(F.col("dataset").isNotNull())
    candidates_df = messages_df.where(F.col("topic").isin(_get_topics(datasets)))
    return with_dataset(candidates_df).where(F.col("dataset").isin(*datasets))


def with_dataset(messages_df: DataFrame) -> DataFrame:
    """Add a ``dataset`` column, null for metadata and for payloads that are not JSON objects."""
    topic, header = F.col("topic"), F.col("_header")
    # Legacy weather records have no kind, so infer it from their fields.
    inferred_kind = first_matching_label(
        [
            ("taf", header["raw_taf"].isNotNull()),
            ("forecast", header["is_forecast"].isNotNull()),
        ]
    )
    kind = F.coalesce(non_empty(header["_kind"]), inferred_kind)
    shared_lookups = [
        F.when(topic == name, lookup_label(kind, kinds))
        for name, kinds in SHARED_TOPICS.items()
    ]
    dataset = F.coalesce(*shared_lookups, lookup_label(topic, LEGACY_TOPICS), topic)
    parsed_header = parse_object(
        "payload", texts=["_kind"], values=["raw_taf", "is_forecast"]
    )
    return (
        allow_duplicate_json_keys(messages_df)
        .withColumn("_header", with_pushdown_barrier(parsed_header))
        .withColumn(
            "dataset", F.when(header.isNotNull() & (topic != METADATA_TOPIC), dataset)
        )
        .drop("_header")
    )


def with_record(
    messages_df: DataFrame, schema: str, also: Sequence[str] = ()
) -> DataFrame:
    """Parse the payload into a ``record`` struct, which is null if it is not a JSON object.

    The struct contains the fields in ``schema`` plus the extra string fields in ``also``.
    """
    fields = to_schema(schema)
    string_fields = [
        field.name for field in fields if field.dataType.typeName() == "string"
    ]
    non_string_fields = [name for name in fields.names if name not in string_fields]
    record = parse_object(
        "payload", texts=[*string_fields, *also], values=non_string_fields
    )
    return allow_duplicate_json_keys(messages_df).withColumn(
        "record", with_pushdown_barrier(record)
    )


def record_fields(schema: str) -> list[Column]:
    """Cast the ``record`` fields to their schema types; missing or mistyped values become null."""
    return [
        as_type(F.col("record")[field.name], field.dataType.simpleString()).alias(
            field.name
        )
        for field in to_schema(schema)
    ]


def decode_messages(messages_df: DataFrame, dataset: str) -> DataFrame:
    """Decode a dataset's messages into typed records, keeping ``seq`` and ``collected_at``."""
    schema = BUS_RECORD_SCHEMAS[dataset]
    return with_record(messages_df, schema).select(
        "seq", "collected_at", *record_fields(schema)
    )


def _get_topics(datasets: Sequence[str]) -> list[str]:
    shared = [
        name
        for name, kinds in SHARED_TOPICS.items()
        if set(kinds.values()) & set(datasets)
    ]
    legacy = [name for name, dataset in LEGACY_TOPICS.items() if dataset in datasets]
    return [*datasets, *shared, *legacy]
