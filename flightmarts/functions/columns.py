"""Helpers for composing column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def first_matching_label(
    rules: Iterable[tuple[str, Column]], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching rule, treating null conditions as false."""
    (label, condition), *remaining_rules = rules
    case_expr = F.when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression, such as JSON parsing, so downstream filters reuse its result.

    Predicate pushdown copies a projected expression into the filter, evaluating it again. Spark
    cannot do that with a generator, and this one yields exactly one row per input row.
    """
    return F.explode(F.array(expr))
