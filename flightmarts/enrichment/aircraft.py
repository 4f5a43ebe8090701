"""Enrich position reports with operator, aircraft type and operational class."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.enrichment.lookups import FREIGHTER_CODE_PATTERN, AircraftLookups
from flightmarts.functions.columns import first_matching_label
from flightmarts.functions.text import full_match, lookup_label, normalise_code
from flightmarts.sources.code_lists import CodeLists

# Maps each transponder category to its emitter class.
EMITTER_CLASSES = {
    "A1": "light",
    "A2": "small",
    "A3": "large",
    "A4": "large",
    "A5": "heavy",
    "A6": "high_performance",
    "A7": "helicopter",
    "B1": "glider",
    "B2": "balloon",
    "B3": "parachutist",
    "B4": "ultralight",
    "B6": "drone",
    "B7": "space",
    "C1": "ground_emergency",
    "C2": "ground_service",
    "C3": "obstacle",
    "C4": "obstacle",
    "C5": "obstacle",
}

# ICAO 24-bit address prefixes allocated to military aircraft.
MILITARY_ADDRESS_PATTERN = r"(?iU)\A\s*(?:AE|AF|43C)"

# Three letters and a flight number. A callsign with no digit is a private registration.
AIRLINE_CALLSIGN_PATTERN = r"\A[A-Z]{3}\D*+\d"


def identify_aircraft(reports: DataFrame, lookups: AircraftLookups) -> DataFrame:
    """Add operator details, aircraft type details and ``emitter_class`` to each report."""
    return _join_aircraft_lookups(reports, lookups).drop("_callsign", "_type")


def classify_aircraft(reports: DataFrame, lookups: AircraftLookups) -> DataFrame:
    """Add the aircraft identity columns and assign one ``aircraft_class`` to each report."""
    aircraft_class = F.col("aircraft_class")
    return (
        _join_aircraft_lookups(reports, lookups)
        .withColumn(
            "aircraft_class",
            first_matching_label(
                _build_classification_rules(lookups.codes), otherwise="other"
            ),
        )
        .withColumns(
            {
                "is_cargo": aircraft_class == "cargo",
                "is_military": aircraft_class == "military",
            }
        )
        .drop("_callsign", "_type")
    )


def _join_aircraft_lookups(reports: DataFrame, lookups: AircraftLookups) -> DataFrame:
    callsign = F.col("_callsign")
    unknown = F.lit("unknown")
    operator_code = F.when(
        callsign.rlike(AIRLINE_CALLSIGN_PATTERN), F.substring(callsign, 1, 3)
    )
    emitter_class = lookup_label(normalise_code("category"), EMITTER_CLASSES)
    lookup_keys = {
        "_callsign": normalise_code("callsign"),
        "_type": normalise_code("aircraft_type"),
    }
    return (
        reports.withColumns(lookup_keys)
        .withColumn("_operator", operator_code)
        .join(lookups.operators, F.col("_operator") == F.col("operator_code"), "left")
        .join(lookups.types, F.col("_type") == F.col("type_code"), "left")
        .withColumns(
            {
                "airframe": F.coalesce("airframe", unknown),
                "emitter_class": F.coalesce(emitter_class, unknown),
            }
        )
        .drop("_operator", "operator_code", "radio_callsign", "type_code")
    )


def _build_classification_rules(code_lists: CodeLists) -> list[tuple[str, Column]]:
    """Return (class, condition) rules in priority order, from most to least specific."""
    emitter = F.col("emitter_class")
    airframe = F.col("airframe")
    engines = F.col("engines")
    operator_category = F.col("operator_category")
    type_category = F.col("type_category")
    type_code = F.col("_type")
    is_landplane = airframe == "landplane"

    def prefix_in(list_name: str) -> Column:
        return F.substring("_callsign", 1, 3).isin(code_lists.codes(list_name))

    def type_in(list_name: str) -> Column:
        return type_code.isin(code_lists.codes(list_name))

    def has_role(role: str) -> Column:
        return (
            (operator_category == role)
            | (type_category == role)
            | prefix_in(f"{role}_callsign")
        )

    is_freighter = type_in("freighter_type") | full_match(
        type_code, FREIGHTER_CODE_PATTERN
    )
    is_helicopter = (airframe == "helicopter") | type_in("helicopter_type")
    is_gyrocopter = (airframe == "gyrocopter") | type_code.isin("GYRO", "AUTOGYRO")
    is_single_piston = (F.col("engine_type") == "piston") & (
        engines.isNull() | (engines < 2)
    )
    is_airliner = emitter.isin("large", "heavy", "high_performance") | (
        is_landplane & (engines >= 2)
    )
    return [
        ("ground", emitter.isin("ground_emergency", "ground_service", "obstacle")),
        (
            "military",
            has_role("military") | F.col("icao24").rlike(MILITARY_ADDRESS_PATTERN),
        ),
        ("cargo", has_role("cargo") | is_freighter),
        ("helicopter", (emitter == "helicopter") | is_helicopter),
        ("glider", (emitter == "glider") | (type_category == "glider")),
        ("drone", (emitter == "drone") | (type_category == "drone")),
        ("balloon", emitter == "balloon"),
        ("ultralight", emitter.isin("ultralight", "parachutist") | is_gyrocopter),
        ("business", (type_category == "business") | type_in("business_type")),
        ("private", is_landplane & is_single_piston),
        (
            "passenger",
            (operator_category == "passenger")
            | prefix_in("airline_callsign")
            | is_airliner,
        ),
        ("private", emitter.isin("light", "small") | is_landplane),
    ]
