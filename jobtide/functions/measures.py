"""Arithmetic and aggregate expressions shared across reports."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, lit, size, sort_array, when

from jobtide.functions.text import ColumnOrName, as_column


def total(count: ColumnOrName, where: Column | None = None) -> Column:
    """Sum a count column, optionally filtered by `where`. Returns 0 if no rows match."""
    filtered_count = count if where is None else when(where, as_column(count))
    return coalesce(F.sum(filtered_count), lit(0))


def percent_of_total(count: ColumnOrName, *partition_cols: str) -> Column:
    """Return each aggregated count as a percentage of its window total, to one decimal place."""
    return F.round(
        as_column(count)
        * 100.0
        / F.sum(count).over(Window.partitionBy(*partition_cols)),
        1,
    )


def integer_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return a whole-number percentage. Divides first in double precision, so 23/40 gives 57."""
    return F.round(as_column(numerator) / as_column(denominator) * 100)


def format_comma_list(values: ColumnOrName) -> Column:
    """Format an array as a sorted, comma-separated string, or null if it is empty."""
    return when(size(values) > 0, array_join(sort_array(values), ","))
