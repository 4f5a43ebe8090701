"""NOTAMs (notices to pilots), classified by the keywords in their free text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.columns import first_matching_label
from flightmarts.functions.text import contains_any
from flightmarts.functions.times import parse_utc
from flightmarts.silver.dataset import Dataset

CLOSURE_KEYWORDS = ("CLSD", "CLOSED")

# NOTAM types in order of precedence: (type, keywords, whether a closure keyword is required).
NOTICE_KINDS = (
    ("runway_closure", ("RWY", "RUNWAY"), True),
    ("taxiway_closure", ("TWY", "TAXIWAY"), True),
    ("navaid", ("NAV", "VOR", "NDB", "ILS"), False),
    ("obstacle", ("OBST", "CRANE", "TOWER"), False),
    ("airspace", ("AIRSPACE", "RESTRICTED", "PROHIBITED"), False),
    ("bird_activity", ("BIRD", "FLOCK"), False),
    ("weather", ("SNOW", "ICE", "FROST"), False),
)

EXCERPT_LENGTH = 500


def classify_notice(uppercase_text: Column) -> Column:
    """Return the first NOTAM type whose keywords match. Substrings inside words also match."""
    has_closure = contains_any(uppercase_text, CLOSURE_KEYWORDS)
    rules = []
    for notam_type, keywords, requires_closure in NOTICE_KINDS:
        has_keyword = contains_any(uppercase_text, keywords)
        rules.append(
            (notam_type, has_keyword & has_closure if requires_closure else has_keyword)
        )
    return first_matching_label(rules, otherwise="other")


class Notices(Dataset):
    """The latest version of each NOTAM. Messages are classified in full, then truncated."""

    name = "notams"
    keys = ("notam_id",)
    quarantine_reason = "missing notam_id or icao_location"
    cluster_by = "collected_at"

    def is_valid(self) -> Column:
        return F.col("notam_id").isNotNull() & F.col("icao_location").isNotNull()

    def clean(self, valid_df: DataFrame) -> DataFrame:
        return valid_df.withColumn("_upper", F.upper("message")).select(
            "notam_id",
            "icao_location",
            classify_notice(F.col("_upper")).alias("notam_type"),
            F.substring("message", 1, EXCERPT_LENGTH).alias("message"),
            "qualification",
            parse_utc("valid_from").alias("valid_from"),
            parse_utc("valid_to").alias("valid_to"),
            "collected_at",
            "seq",
        )
