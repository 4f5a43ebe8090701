"""Strict JSON document parsing with lenient field extraction.

A malformed document parses to null. Fields are extracted either as ``texts`` (strings, which
accept any JSON value) or as ``values`` (variants, which keep their JSON type until cast by a helper
below). Unlike with a typed schema, a type mismatch in one field never nulls out the others.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.columns import ColumnOrName, to_column
from flightmarts.functions.text import full_match

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "_end_of_document"

_DECIMAL_PATTERN = r"-?\d+(?:\.\d+)?"


def allow_duplicate_json_keys(df: DataFrame) -> DataFrame:
    """Configure the session to keep the last value of a duplicate JSON key, and return ``df``.

    Duplicate keys are valid JSON, but by default they make the whole variant null. Spark exposes
    this setting only on the session, not as an option of the parsing functions.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def parse_object(
    text: ColumnOrName, *, texts: Iterable[str] = (), values: Iterable[str] = ()
) -> Column:
    """Parse the named fields of a JSON object into a struct; return null for any other input.

    Spark's parser stops after the first value and ignores trailing content. To reject such input,
    the text is wrapped in an array ending in a sentinel that the parser must reach.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":""}}]'))
    parsed = F.from_json(
        wrapped,
        f"array<{_build_struct_ddl([*texts, _END_SENTINEL], values)}>",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_complete(items: Column) -> Column:
        return F.when(F.get(items, 1)[_END_SENTINEL].isNotNull(), F.get(items, 0))

    return F.transform(F.array(parsed), unwrap_if_complete)[0]


def parse_value(text: ColumnOrName) -> Column:
    """Parse any JSON value into a variant; return null for malformed input."""
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))

    def unwrap_single_value(items: Column) -> Column:
        is_single_value = (F.size(items) == 2) & (
            as_text(F.get(items, 1)) == _END_SENTINEL
        )
        return F.when(is_single_value, F.get(items, 0))

    return F.transform(
        F.array(F.from_json(wrapped, "array<variant>", _STRICT_JSON_OPTIONS)),
        unwrap_single_value,
    )[0]


def as_struct(value: ColumnOrName, values: Iterable[str]) -> Column:
    """Cast a JSON object to a struct of the named fields; return null for other types."""
    return to_column(value).try_cast(_build_struct_ddl((), values))


def as_struct_array(
    value: ColumnOrName, texts: Iterable[str], values: Iterable[str] = ()
) -> Column:
    """Cast a JSON array to an array of structs; non-object elements become null."""
    return to_column(value).try_cast(f"array<{_build_struct_ddl(texts, values)}>")


def as_array(value: ColumnOrName) -> Column:
    """Cast a JSON array to an array of variants; return null for other types."""
    return to_column(value).try_cast("array<variant>")


def as_text(value: ColumnOrName) -> Column:
    """Return strings unchanged and serialise other values as JSON; null stays null."""
    return to_column(value).try_cast("string")


def as_number(value: ColumnOrName) -> Column:
    """Cast a JSON number to a double; return null for other types."""
    is_string_or_boolean = F.schema_of_variant(value).isin("STRING", "BOOLEAN")
    return F.when(~is_string_or_boolean, to_column(value).try_cast("double"))


def as_whole_number(value: ColumnOrName, data_type: str = "int") -> Column:
    """Cast a JSON number to ``data_type`` if it is integral and in range; otherwise return null."""
    number = as_number(value)
    return F.when(number == F.rint(number), number.try_cast(data_type))


def as_numeric(value: ColumnOrName) -> Column:
    """Cast a JSON number or plain decimal string to a double; return null for anything else."""
    text = as_text(value)
    return F.when(full_match(text, _DECIMAL_PATTERN), text.cast("double")).otherwise(
        as_number(value)
    )


def as_boolean(value: ColumnOrName) -> Column:
    """Return the value of a JSON boolean, or null for other types."""
    return F.when(
        F.schema_of_variant(value) == "BOOLEAN", to_column(value).try_cast("boolean")
    )


def as_type(value: ColumnOrName, data_type: str) -> Column:
    """Cast a JSON value to the given SQL type; return null on a type mismatch."""
    if data_type in ("int", "bigint"):
        return as_whole_number(value, data_type)
    return {"string": as_text, "double": as_number, "boolean": as_boolean}[data_type](
        value
    )


def has_value(value: ColumnOrName) -> Column:
    """Check that a field is present and non-null. A variant's ``isNotNull`` only tests presence."""
    return as_text(value).isNotNull()


def _build_struct_ddl(texts: Iterable[str], values: Iterable[str]) -> str:
    field_types = dict.fromkeys(texts, "string") | dict.fromkeys(values, "variant")
    return (
        "struct<"
        + ",".join(f"`{name}`:{field_type}" for name, field_type in field_types.items())
        + ">"
    )
