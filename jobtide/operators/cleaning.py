"""Validate, deduplicate, normalise and label raw listings."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from hashlib import sha256
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    equal_null,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from jobtide.functions.labels import (
    JOB_TYPE_RULES,
    SENIORITY_RULES,
    KeywordRules,
    classify_job_type,
    classify_seniority,
)
from jobtide.functions.pay import NOT_SPECIFIED, SALARY_MARKERS, clean_salary
from jobtide.functions.skills import KNOWN_SKILLS, extract_skills
from jobtide.functions.text import strip, title_case
from jobtide.operators.scaling import (
    prepend_key_hash,
    add_row_numbers,
    with_group_aggregates,
)
from jobtide.sources.scratch import Store, materialize
from jobtide.sources.sites import DEFAULT_LOCATION

# Deduplication keys: LISTING_KEY identifies a raw row, ADVERT_KEY an advert within a run.
LISTING_KEY = ("run_id", "ingest_seq")
ADVERT_KEY = ("run_id", "title", "company")
FEED_ORDER = ("ingest_seq",)


@dataclass(frozen=True)
class Labelling:
    """Rules for deriving a listing's four labels. Override any of them to support another market."""

    job_type: KeywordRules = JOB_TYPE_RULES
    seniority: KeywordRules = SENIORITY_RULES
    skills: Sequence[str] = KNOWN_SKILLS
    pay_markers: Sequence[str] = SALARY_MARKERS

    @classmethod
    def from_json(cls, text: str) -> "Labelling":
        """Parse rules from a JSON object. Omitted fields keep their defaults.

        `job_type` and `seniority` are objects with the fields of `KeywordRules`.
        """
        fields = json.loads(text)
        for name in {"job_type", "seniority"}.intersection(fields):
            fields[name] = KeywordRules(**fields[name])
        return cls(**fields)

    def fingerprint(self) -> str:
        """Return an order-sensitive SHA-256 hash of the rules."""
        return sha256(json.dumps(asdict(self)).encode()).hexdigest()

    def columns(self) -> dict[str, Column]:
        """Return the label expressions by column name, derived from title, summary and salary."""
        return {
            "job_type": classify_job_type("title", self.job_type),
            "seniority": classify_seniority("title", self.seniority),
            "skills_mentioned": extract_skills("summary", self.skills),
            "salary_clean": clean_salary("salary", self.pay_markers),
        }


DEFAULT_LABELLING = Labelling()


def has_title() -> Column:
    """Return whether the title is non-null and non-blank. The result is never null."""
    return isnotnull("title") & (strip("title") != "")


def drop_untitled(raw: DataFrame) -> DataFrame:
    """Drop rows whose title is null or blank."""
    return raw.where(has_title())


def fill_null_company(raw: DataFrame) -> DataFrame:
    """Turn a null company into 'Not specified'. An empty one stays empty."""
    return raw.withColumn("company", coalesce("company", lit(NOT_SPECIFIED)))


def dedup_listings(
    raw: DataFrame, keys: Sequence[str] = ADVERT_KEY, order: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order`.

    Spark also applies the window group limit before the shuffle, so a hot key sends one row per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*prepend_key_hash(keys)).orderBy(*order)
    )
    return raw.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")


def normalize_names(raw: DataFrame) -> DataFrame:
    """Strip and title-case the title and the company."""
    return raw.withColumns(
        {name: title_case(strip(name)) for name in ("title", "company")}
    )


def normalize_location(raw: DataFrame, default: str = DEFAULT_LOCATION) -> DataFrame:
    """Replace a null location with `default` and strip whitespace."""
    return raw.withColumn("location", strip(coalesce("location", lit(default))))


def enrich(raw: DataFrame, labelling: Labelling = DEFAULT_LABELLING) -> DataFrame:
    """Add or replace job_type, seniority, skills_mentioned and salary_clean."""
    return raw.withColumns(labelling.columns())


def dedup_titled_adverts(
    raw: DataFrame, order: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Drop untitled rows, fill null companies and keep each advert's first occurrence per run."""
    return dedup_listings(fill_null_company(drop_untitled(raw)), order=order)


def standardize(
    adverts: DataFrame, labelling: Labelling = DEFAULT_LABELLING
) -> DataFrame:
    """Apply the row-level cleaning steps: normalise names and location, then add labels."""
    return enrich(normalize_location(normalize_names(adverts)), labelling)


def clean_listings(
    raw: DataFrame,
    labelling: Labelling = DEFAULT_LABELLING,
    *,
    normalize_keys: bool = False,
    scope: Literal["run", "history"] = "run",
) -> DataFrame:
    """Transform a raw feed into labelled listings, one per advert and run.

    Adverts are deduplicated on their raw title and company, so variants in case or padding are
    retained unless `normalize_keys` is set. With `scope="history"`, an advert is kept only in the
    first run that contains it.
    """
    if scope not in ("run", "history"):
        raise ValueError(f"scope must be 'run' or 'history', not {scope!r}")
    valid_listings = fill_null_company(drop_untitled(raw))
    dedup_input = normalize_names(valid_listings) if normalize_keys else valid_listings
    if scope == "run":
        adverts = dedup_listings(dedup_input)
    else:
        adverts = dedup_listings(
            dedup_input, keys=("title", "company"), order=LISTING_KEY
        )
    return standardize(adverts, labelling)


def assign_ids(
    listings: DataFrame,
    start: int = 1,
    order: Sequence[str] = FEED_ORDER,
    store: Store = materialize,
) -> DataFrame:
    """Assign consecutive ids from `start`, ordered by run and then by `order`."""
    return add_row_numbers(listings, ["run_id", *order], "id", start, store)


def build_history_rows(
    raw: DataFrame,
    first_id: int,
    order: Sequence[str] = FEED_ORDER,
    labelling: Labelling = DEFAULT_LABELLING,
    store: Store = materialize,
) -> DataFrame:
    """Clean listings and assign ids. Labels are added last, as numbering reads its input twice."""
    return standardize(
        assign_ids(dedup_titled_adverts(raw, order), first_id, order, store), labelling
    )


def dedup_normalized(raw: DataFrame) -> DataFrame:
    """Return the first occurrence and occurrence count per run and normalised title and company."""
    value_columns = ("ingest_seq", "source", "location", "salary")
    valid_listings = drop_untitled(raw).select(*ADVERT_KEY, *value_columns).distinct()
    return (
        normalize_names(fill_null_company(valid_listings))
        .groupBy(*prepend_key_hash(ADVERT_KEY))
        .agg(
            F.min(struct(*value_columns)).alias("first"), count("*").alias("sightings")
        )
        .select(*ADVERT_KEY, "first.*", "sightings")
    )


def rejected_listings(raw: DataFrame) -> DataFrame:
    """Return the raw rows that cleaning drops, with the `reason` and, for duplicates, `kept_seq`."""
    output_columns = (*LISTING_KEY, "title", "company", "source")
    listings = raw.select(*output_columns).distinct()
    with_employer = listings.withColumn(
        "employer", coalesce("company", lit(NOT_SPECIFIED))
    )
    with_first_seq = with_group_aggregates(
        with_employer,
        ("run_id", "title", "employer"),
        {"first_seq": F.min("ingest_seq")},
    )
    return with_first_seq.where(
        ~has_title() | (col("ingest_seq") > col("first_seq"))
    ).select(
        *output_columns,
        when(has_title(), "duplicate").otherwise("untitled").alias("reason"),
        when(has_title(), col("first_seq")).alias("kept_seq"),
    )


def relabel(jobs: DataFrame, labelling: Labelling = DEFAULT_LABELLING) -> DataFrame:
    """Recompute the labels of stored rows, keeping the old values in `previous_labels`."""
    labels = labelling.columns()
    return jobs.withColumn("previous_labels", struct(*labels)).withColumns(labels)


def label_changes(relabelled: DataFrame) -> DataFrame:
    """Return one row per label that `relabel` changed, with its old and new values."""
    comparisons = [
        struct(
            lit(name).alias("field"),
            col(f"previous_labels.{name}").alias("old_value"),
            col(name).alias("new_value"),
        )
        for name in relabelled.schema["previous_labels"].dataType.names
    ]
    label_pairs = relabelled.select("id", inline(array(*comparisons)))
    return label_pairs.where(~equal_null("old_value", "new_value"))
