"""Helpers for joining selection results back to documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it has few rows, to avoid shuffling the texts."""
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_ROWS else keys
