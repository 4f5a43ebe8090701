"""Parse CSV text in a column, for files with a variable number of fields per line."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightmarts.functions.columns import ColumnOrName

_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'
_DELIMITED_FIELD_PATTERN = rf",((?:{_QUOTED_FIELD_PATTERN})?[^,]*)"


def split_lines(text: ColumnOrName) -> Column:
    """Split text on LF or CRLF line endings."""
    return F.split(text, r"\r?\n")


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into fields, preserving quotes.

    ``from_csv`` cannot distinguish an empty last field from a missing one, so it cannot be used to
    detect lines with too few fields.
    """
    return F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_DELIMITED_FIELD_PATTERN), 1
    )


def get_field(fields: ColumnOrName, position: int) -> Column:
    """Return the unquoted field at a 1-based position. Backslashes are not treated as escapes."""
    raw_field = F.get(fields, position - 1)
    unquoted = F.replace(
        F.regexp_replace(raw_field, rf"\A{_QUOTED_FIELD_PATTERN}", "$1"),
        F.lit('""'),
        F.lit('"'),
    )
    return F.when(raw_field.startswith('"'), unquoted).otherwise(raw_field)
