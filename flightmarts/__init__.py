"""A flight-operations lakehouse on Spark: from raw feeds to punctuality marts and a live map."""

__version__ = "0.1.0"
