"""Order item column expressions shared by several reports."""

from pyspark.sql import Column
from pyspark.sql.functions import col, trunc

from marketlake.schemas import CANCELLED, COMPLETED, REFUNDED


def is_completed() -> Column:
    return col("item_status") == COMPLETED


def is_refunded() -> Column:
    return col("item_status") == REFUNDED


def is_cancelled() -> Column:
    return col("item_status") == CANCELLED


def gross_amount() -> Column:
    """Return the line total plus shipping, or null if either is null."""
    return col("line_total") + col("shipping_fee_item")


def order_month() -> Column:
    """Truncate the order date to the first day of the month."""
    return trunc("order_date", "month").alias("order_month")
