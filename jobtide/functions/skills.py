"""Expressions for extracting skills from listing text and parsing stored skill lists."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    lit,
    regexp_extract_all,
    sort_array,
    split,
    transform,
    trim,
)

from jobtide.functions.text import (
    SPACE_CHARS,
    ColumnOrName,
    matches,
    extract_whole_phrases,
)

# Default skills to extract. Matches are returned in this order.
KNOWN_SKILLS = (
    "python",
    "sql",
    "power bi",
    "tableau",
    "excel",
    "machine learning",
    "azure",
    "aws",
    "gcp",
    "dbt",
    "airflow",
    "pandas",
    "scikit-learn",
    "tensorflow",
    "pytorch",
    "snowflake",
    "databricks",
    "spark",
)
SKILL_SEPARATOR = ", "

_TRIMMED_ITEM_PATTERN = f"[^,{SPACE_CHARS}](?:[^,]*[^,{SPACE_CHARS}])?"


def extract_skills(
    summary: ColumnOrName, skills: Sequence[str] = KNOWN_SKILLS
) -> Column:
    """Extract whole-word skill matches as a comma-separated string, or '' if there are none."""
    return array_join(extract_whole_phrases(summary, skills), SKILL_SEPARATOR)


def split_at_separator(stored: ColumnOrName) -> Column:
    """Split a skill list for market reports, keeping duplicates. "python,sql" is one skill."""
    items = transform(split(stored, SKILL_SEPARATOR), lambda item: trim(item))
    return array_remove(items, "")


def split_at_commas(stored: ColumnOrName) -> Column:
    """Split a skill list for the dashboard, keeping duplicates. "python,sql" is two skills."""
    return regexp_extract_all(stored, lit(_TRIMMED_ITEM_PATTERN), 0)


def skill_set(stored: ColumnOrName) -> Column:
    """Split a skill list on commas and return the sorted, distinct skills."""
    return sort_array(array_distinct(split_at_commas(stored)))


def has_skills(stored: ColumnOrName) -> Column:
    """Check whether the list's `skill_set` is non-empty. Null input returns null."""
    return matches(stored, f"[^,{SPACE_CHARS}]")
