"""Prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def once(expr: Column) -> Column:
    """Evaluate an expression once per row. Catalyst inlines projections, but not generators, into later filters."""
    return explode(array(expr))
