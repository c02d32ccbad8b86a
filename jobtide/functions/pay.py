"""Expressions for cleaning and parsing salary strings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    lit,
    lower,
    regexp_extract_all,
    replace,
    transform,
    when,
)

from jobtide.functions.text import ColumnOrName, as_column, contains_any, strip

NOT_SPECIFIED = "Not specified"

# A salary string is kept if it contains any of these substrings.
SALARY_MARKERS = ("€", "£", "k", "per", "year", "annual", "000")
# Substrings that indicate a non-euro currency or a pay period shorter than a year.
NON_ANNUAL_EUR_MARKERS = ("£", "$", "hour", "day", "week", "month")
# Numbers outside this range are assumed to be bonuses, job codes, etc., not annual salaries.
MIN_YEARLY_PAY = 10_000.0
MAX_YEARLY_PAY = 1_000_000.0

_AMOUNT_PATTERN = r"[0-9]+(?:\.[0-9]+)?k?"


def clean_salary(
    salary: ColumnOrName, markers: Sequence[str] = SALARY_MARKERS
) -> Column:
    """The stripped text if it looks like pay, else 'Not specified'; never null."""
    return when(contains_any(lower(salary), markers), strip(salary)).otherwise(
        NOT_SPECIFIED
    )


def has_salary(salary_clean: ColumnOrName = "salary_clean") -> Column:
    """Check whether a cleaned salary differs from the placeholder. Null input returns null."""
    return as_column(salary_clean) != NOT_SPECIFIED


def has_salary_or_null(salary_clean: ColumnOrName = "salary_clean") -> Column:
    """Like `has_salary`, but return true for null, consistent with the headline metrics."""
    return ~as_column(salary_clean).eqNullSafe(NOT_SPECIFIED)


def yearly_pay(salary_clean: ColumnOrName = "salary_clean") -> Column:
    """Return the midpoint of the annual salary range in euros, or null if there is none.

    "45k-55k" gives 50000. In "€45-55k" only the second number counts as an annual amount.
    """
    text = replace(lower(salary_clean), lit(","))
    numbers = transform(
        regexp_extract_all(text, lit(_AMOUNT_PATTERN), 0),
        lambda number: replace(number, lit("k"), lit("e3")).cast("double"),
    )
    amounts = F.filter(
        numbers, lambda number: number.between(MIN_YEARLY_PAY, MAX_YEARLY_PAY)
    )
    is_annual_eur = has_salary(salary_clean) & ~contains_any(
        text, NON_ANNUAL_EUR_MARKERS
    )
    # Bind the amounts to a lambda argument so they are parsed once for both min and max.
    midpoint = transform(
        array(amounts), lambda arr: (array_min(arr) + array_max(arr)) / 2
    )
    return when(is_annual_eur, midpoint[0])
