"""Build the aircraft type and operator lookup tables for classification from raw registers."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmarts.functions.columns import first_matching_label
from flightmarts.functions.json_values import as_type
from flightmarts.functions.numbers import small_count
from flightmarts.functions.text import contains_any, full_match, lookup_label, strip
from flightmarts.operators.conform import to_schema
from flightmarts.operators.dedup import keep_first
from flightmarts.sources.code_lists import CodeLists
from flightmarts.sources.raw import RawZone
from flightmarts.storage.exports import write_json_documents

# A designator such as L2J encodes the airframe, engine count and engine type.
DESIGNATOR_PATTERN = r"\A([LHGSAT])([0-9]{0,9})([PTJE]?)\z"
AIRFRAMES = {
    "L": "landplane",
    "H": "helicopter",
    "G": "gyrocopter",
    "S": "seaplane",
    "A": "amphibian",
    "T": "tiltrotor",
}
ENGINE_TYPES = {"P": "piston", "T": "turboprop", "J": "jet", "E": "electric"}

FREIGHTER_CODE_PATTERN = "[A-Z]{1,2}[0-9]{2,3}F"

# Sentinel values for missing codes and text fields in the operator register.
MISSING_CODES = ("", "-", "N/A", "NA", "\\N")
MISSING_TEXTS = ("-", "\\N")

# Fields of the array stored for each type code in a type map, in array order.
TYPE_MAP_VALUE_SCHEMA = """
    type_name string, airframe string, engines int, engine_type string, wake_category string,
    type_category string
"""


@dataclass(frozen=True)
class AircraftLookups:
    """Static reference data used to enrich position reports."""

    types: DataFrame
    operators: DataFrame
    performance: DataFrame
    codes: CodeLists

    @classmethod
    def from_registers(cls, raw_zone: RawZone) -> Self:
        """Build the lookups from the raw registers."""
        aircraft_types = raw_zone.table("aircraft_types")
        code_lists = raw_zone.code_lists
        operators = build_operator_lookup(
            raw_zone.table("operator_records"), code_lists
        )
        return cls(
            build_type_lookup(aircraft_types, code_lists),
            operators,
            aircraft_types,
            code_lists,
        )


def build_type_lookup(aircraft_types: DataFrame, code_lists: CodeLists) -> DataFrame:
    """Parse each aircraft type's designator and categorise the type by name and code."""
    designator = strip("designator")
    airframe_code, engine_count, engine_code = (
        F.regexp_extract(designator, DESIGNATOR_PATTERN, n) for n in (1, 2, 3)
    )

    def build_keyword_rule(category: str) -> tuple[str, Column]:
        return category, contains_any(
            F.lower("type_name"), code_lists.codes(f"type_hint_{category}")
        )

    category_rules = [
        build_keyword_rule("military"),
        build_keyword_rule("drone"),
        build_keyword_rule("glider"),
        ("cargo", full_match(F.upper("type_code"), FREIGHTER_CODE_PATTERN)),
        build_keyword_rule("business"),
    ]
    return aircraft_types.select(
        "type_code",
        "type_name",
        F.coalesce(lookup_label(airframe_code, AIRFRAMES), F.lit("unknown")).alias(
            "airframe"
        ),
        small_count(engine_count).alias("engines"),
        lookup_label(engine_code, ENGINE_TYPES).alias("engine_type"),
        "wake_category",
        first_matching_label(category_rules, otherwise="").alias("type_category"),
    )


def build_operator_lookup(
    operator_records: DataFrame, code_lists: CodeLists
) -> DataFrame:
    """Return the latest operator per callsign prefix, categorised by name and radio callsign."""

    def empty_if_missing(column: str) -> Column:
        return F.when(~F.col(column).isin(*MISSING_TEXTS), F.col(column)).otherwise("")

    cleaned = operator_records.where(~F.col("icao").isin(*MISSING_CODES)).select(
        F.upper("icao").alias("operator_code"),
        empty_if_missing("operator_name").alias("operator_name"),
        empty_if_missing("country").alias("operator_country"),
        empty_if_missing("radio_callsign").alias("radio_callsign"),
        "line_no",
    )
    search_text = F.lower(F.concat_ws(" ", "operator_name", "radio_callsign"))
    category_rules = [
        (
            category,
            contains_any(search_text, code_lists.codes(f"operator_hint_{category}")),
        )
        for category in ("military", "cargo", "government")
    ]
    latest_operators = keep_first(cleaned, ["operator_code"], [F.desc("line_no")]).drop(
        "line_no"
    )
    return latest_operators.withColumn(
        "operator_category", first_matching_label(category_rules, otherwise="passenger")
    )


def write_type_map(type_lookup: DataFrame, path: str) -> None:
    """Write the type lookup to a new folder as a JSON map from type code to a list of values."""
    values = F.array(
        *(
            F.col(name).cast("variant")
            for name in to_schema(TYPE_MAP_VALUE_SCHEMA).names
        )
    )
    entry = F.regexp_extract(
        F.to_json(F.create_map("type_code", values)), r"(?s)\{(.*)\}", 1
    )
    write_json_documents(type_lookup.select(entry), path, "{}")


def read_type_map(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain or gzip-compressed type map from a file or folder."""
    document = F.from_json("value", "map<string,array<variant>>", {"mode": "FAILFAST"})
    entries = spark.read.text(path, wholetext=True).select(
        F.explode(document).alias("type_code", "values")
    )
    return entries.select(
        "type_code",
        *(
            as_type(F.get("values", index), field.dataType.simpleString()).alias(
                field.name
            )
            for index, field in enumerate(to_schema(TYPE_MAP_VALUE_SCHEMA))
        ),
    )
