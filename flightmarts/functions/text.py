"""Cleaning and matching of codes and free text."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightmarts.functions.columns import ColumnOrName, to_column

# All Unicode whitespace characters; the highest code point is U+3000.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: ColumnOrName) -> Column:
    """Remove all leading and trailing whitespace; ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(_WHITESPACE))


def normalise_code(code: ColumnOrName) -> Column:
    """Strip surrounding whitespace from a code and convert it to upper case."""
    return F.upper(strip(code))


def first_word(text: ColumnOrName) -> Column:
    """Return the first whitespace-delimited word, or null if there is none."""
    return non_empty(F.regexp_extract(text, f"[^{_WHITESPACE}]+", 0))


def non_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.when(to_column(text) != "", to_column(text))


def first_non_empty(*columns: ColumnOrName) -> Column:
    """Return the first value that is neither null nor empty."""
    return F.coalesce(*map(non_empty, columns))


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches; unlike ``$``, this allows no trailing newline."""
    return to_column(text).rlike(rf"\A(?:{pattern})\z")


def contains_any(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the literal substrings."""
    substring_array = F.lit(list(substrings)).cast("array<string>")
    return F.exists(
        substring_array, lambda substring: to_column(text).contains(substring)
    )


def lookup_label(code: ColumnOrName, labels: Mapping[str, str | None]) -> Column:
    """Look up the label for a code; return null if it has none."""
    entries = [F.lit(item) for entry in labels.items() for item in entry]
    return F.try_element_at(
        F.create_map(*entries).cast("map<string,string>"), to_column(code)
    )
