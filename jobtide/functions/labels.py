"""Keyword classifiers for job type, seniority, location and work model."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, isnull, lit, lower, when

from jobtide.functions.text import ColumnOrName, any_of, contains_any, matches

INTERNSHIP = "Internship / Graduate"
JUNIOR = "Junior / Entry"
SENIOR = "Senior"


@dataclass(frozen=True)
class KeywordRules:
    """Classification rules that map labels to keywords, in priority order.

    Keywords match as case-insensitive substrings. If `ascii_case` is set, case is ignored only for
    ASCII letters. Unmatched text gets `default`. Null gets `null_label` if set, otherwise
    `default`.
    """

    keywords: Mapping[str, Sequence[str]]
    default: str
    null_label: str | None = None
    ascii_case: bool = False

    def label(self, text: ColumnOrName) -> Column:
        """Return the first label with a keyword that matches the text."""
        search_text = text if self.ascii_case else lower(text)
        label_expr = when(isnull(search_text), self.null_label or self.default)
        for label, keywords in self.keywords.items():
            label_expr = label_expr.when(self._holds_any(search_text, keywords), label)
        return label_expr.otherwise(self.default)

    def _holds_any(self, search_text: ColumnOrName, keywords: Sequence[str]) -> Column:
        if self.ascii_case:
            return any_of(
                matches(search_text, f"(?i){re.escape(keyword)}")
                for keyword in keywords
            )
        return contains_any(search_text, [keyword.lower() for keyword in keywords])


# Default rules for data roles in Ireland: title keywords first, then locations.
JOB_TYPE_RULES = KeywordRules(
    {
        INTERNSHIP: ["intern", "grad", "placement"],
        "Data Scientist": ["scientist", "science"],
        "Data Engineer": ["engineer"],
        "BI / Visualisation": ["bi ", "business intelligence", "power bi", "tableau"],
        "Data Analyst": ["analyst"],
    },
    default="Other",
)
SENIORITY_RULES = KeywordRules(
    {
        JUNIOR: ["intern", "junior", "graduate", "entry", "jr", "placement"],
        SENIOR: ["senior", "sr.", "lead", "principal", "head", "staff"],
        "Manager / Director": ["manager", "director", "vp", "chief"],
    },
    default="Mid-Level",
)
DASHBOARD_CITY_RULES = KeywordRules(
    {
        location: [location]
        for location in [
            "Dublin",
            "Cork",
            "Limerick",
            "Galway",
            "Waterford",
            "Remote",
            "Hybrid",
        ]
    },
    default="Other",
    null_label="Not Specified",
)
REPORT_CITY_RULES = KeywordRules(
    {
        location: [location]
        for location in ["Dublin", "Cork", "Limerick", "Galway", "Remote"]
    }
    | {"Hybrid / Flexible": ["Hybrid"]},
    default="Other / Not Specified",
    ascii_case=True,
)
WORK_MODEL_RULES = KeywordRules(
    {"Remote": ["remote"], "Hybrid": ["hybrid"]},
    default="On-site / Not Specified",
    ascii_case=True,
)


def classify_job_type(
    title: ColumnOrName, rules: KeywordRules = JOB_TYPE_RULES
) -> Column:
    """Classify the job type from a job title."""
    return rules.label(title)


def classify_seniority(
    title: ColumnOrName, rules: KeywordRules = SENIORITY_RULES
) -> Column:
    """Classify the seniority level from a job title."""
    return rules.label(title)


def extract_city(
    location: ColumnOrName, rules: KeywordRules = DASHBOARD_CITY_RULES
) -> Column:
    """Map a location to the city label used in the dashboard and exports."""
    return rules.label(location)


def location_bucket(
    location: ColumnOrName, rules: KeywordRules = REPORT_CITY_RULES
) -> Column:
    """Map a location to the coarser bucket used in reports."""
    return rules.label(location)


def work_model(
    title: ColumnOrName, summary: ColumnOrName, rules: KeywordRules = WORK_MODEL_RULES
) -> Column:
    """Classify a listing's text as remote, hybrid or on-site. A null title gets the default."""
    return rules.label(concat(title, lit(" "), coalesce(summary, lit(""))))


def is_internship() -> Column:
    """Check whether the stored `job_type` is the internship / graduate label."""
    return col("job_type") == INTERNSHIP
