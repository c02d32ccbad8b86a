"""Date expressions for local timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_sub,
    dayofyear,
    floor,
    hour,
    lit,
    lower,
    lpad,
    make_timestamp_ntz,
    month,
    regexp_extract,
    trunc,
    weekday,
    when,
    year,
)

from jobtide.functions.text import ColumnOrName, as_column, matches, strip

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def day_of(time: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(time).cast("date")


def week_start(time: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's week."""
    return trunc(day_of(time), "week")


def month_start(time: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(day_of(time), "month")


def hour_start(time: ColumnOrName) -> Column:
    """Truncate to the hour. Avoids `date_trunc`, which shifts the hour at DST transitions."""
    day = day_of(time)
    return make_timestamp_ntz(
        year(day), month(day), F.day(day), hour(time), lit(0), lit(0)
    )


def week_num(time: ColumnOrName) -> Column:
    """Return the week number, '00' to '53'. Week '01' starts on the year's first Monday."""
    day = day_of(time)
    week_number = floor((dayofyear(day) + 6 - weekday(day)) / 7)
    return lpad(week_number.cast("string"), 2, "0")


def parse_time(text: ColumnOrName) -> Column:
    """Parse yyyy-MM-dd HH:mm:ss as `timestamp_ntz`, returning null for invalid input."""
    well_formed = when(
        matches(text, rf"^{_DATE_PATTERN} {_TIME_PATTERN}\z"), as_column(text)
    )
    return well_formed.try_cast("timestamp_ntz")


def parse_posted_date(posted_text: ColumnOrName, seen_at: ColumnOrName) -> Column:
    """Parse an absolute or relative posting date, returning null for unsupported formats.

    Supports yyyy-MM-dd and these formats relative to `seen_at`: "today", "yesterday",
    "3 days ago", "30+ days ago" and "2 weeks ago".
    """
    text = lower(strip(posted_text))

    def extract_offset(unit: str) -> Column:
        pattern = rf"^([0-9]{{1,3}})\+? {unit}s? ago\z"
        return when(
            matches(text, pattern), regexp_extract(text, pattern, 1).cast("int")
        )

    days_ago = (
        when(text == "today", 0)
        .when(text == "yesterday", 1)
        .otherwise(coalesce(extract_offset("day"), extract_offset("week") * 7))
    )
    relative_date = date_sub(day_of(seen_at), days_ago)
    return when(matches(text, rf"^{_DATE_PATTERN}\z"), text.try_cast("date")).otherwise(
        relative_date
    )
