"""On-time performance expressions over the ``status`` and ``delay_minutes`` columns.

Unknown delays are null. They are excluded from averages and never treated as zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightmarts.functions.columns import first_matching_label
from flightmarts.functions.numbers import round_half_up, fraction_true_ignoring_nulls

ON_TIME_MINUTES = 15

# Delay classes with their inclusive upper bounds in minutes; also used as the cost brackets.
DELAY_CLASSES = (
    ("early_or_on_time", 0),
    ("minor_delay", 15),
    ("moderate_delay", 60),
    ("significant_delay", 180),
)


def is_cancelled() -> Column:
    """Return whether the flight was cancelled."""
    return F.col("status") == "cancelled"


def is_operated() -> Column:
    """Return whether the flight has a known status other than cancelled."""
    return F.col("status") != "cancelled"


def is_on_time() -> Column:
    """Return whether the delay is within the industry on-time threshold; null if unknown."""
    return F.col("delay_minutes") <= ON_TIME_MINUTES


def is_late() -> Column:
    """Return whether the delay exceeds the industry on-time threshold; null if unknown."""
    return F.col("delay_minutes") > ON_TIME_MINUTES


def clip_at_zero(minutes: Column) -> Column:
    """Clip negative delays to zero, preserving nulls (``greatest`` would turn them into zero)."""
    return F.when(minutes < 0, 0.0).otherwise(minutes)


def delay_class(unknown: str = "unknown") -> Column:
    """Classify the delay, using ``unknown`` as the label for null delays."""
    delay = F.col("delay_minutes")
    threshold_rules = [
        (label, delay <= upper_bound) for label, upper_bound in DELAY_CLASSES
    ]
    return first_matching_label(
        [(unknown, delay.isNull()), *threshold_rules], otherwise="severe_delay"
    )


def average_delay(decimals: int = 2) -> Column:
    """Return an aggregate for the rounded mean of non-null delays."""
    return round_half_up(F.avg("delay_minutes"), decimals)


def on_time_rate(on_time_flag: Column | None = None) -> Column:
    """Return an aggregate for the rounded fraction of on-time flights, ignoring nulls."""
    return round_half_up(
        fraction_true_ignoring_nulls(
            is_on_time() if on_time_flag is None else on_time_flag
        ),
        4,
    )


def cancelled_count() -> Column:
    """Return an aggregate for the number of cancelled flights."""
    return F.count_if(is_cancelled())
