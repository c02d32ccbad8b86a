"""Column expressions for URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    replace,
    startswith,
    substring_index,
    url_encode,
    when,
)

from jobtide.functions.text import ColumnOrName, as_column

# Spark only provides form encoding; these replacements convert it to percent-encoding.
_FORM_TO_PERCENT = {"+": "%20", "*": "%2A", "%2F": "/", "%7E": "~"}


def url_quote(text: ColumnOrName) -> Column:
    """Percent-encode every UTF-8 byte except ASCII letters, digits and `_.-~/`."""
    encoded = url_encode(text)
    for form_token, replacement in _FORM_TO_PERCENT.items():
        encoded = replace(encoded, lit(form_token), lit(replacement))
    return encoded


def absolute_url(href: ColumnOrName, base_url: str) -> Column:
    """Prepend `base_url` to links that start with a slash, leaving other links unchanged."""
    href = as_column(href)
    return when(href.startswith("/"), concat(lit(base_url), href)).otherwise(href)


def advert_address(url: ColumnOrName) -> Column:
    """Strip the query string (tracking parameters) and fragment; null for non-absolute URLs."""
    canonical_url = substring_index(substring_index(url, "?", 1), "#", 1)
    return when(startswith(url, lit("http")), canonical_url)
