"""Employer analysis: hiring streaks, skill similarity and company name resolution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    lower,
    overlay,
    regexp_replace,
    sequence,
    sha2,
    struct,
    when,
)

from jobtide.functions.dates import month_start
from jobtide.functions.labels import is_internship
from jobtide.operators.components import connected_components
from jobtide.operators.reports import internship_targets, top_companies
from jobtide.operators.scaling import with_group_aggregates
from jobtide.operators.skills import count_by_skill
from jobtide.operators.summaries import ListingCounts, aggregate_listing_counts
from jobtide.sources.scratch import materialize

# Optional legal suffixes, ignored when matching company names.
LEGAL_SUFFIXES = ("ltd", "limited", "plc", "dac")
# Below this length, names at edit distance 1 usually belong to different companies.
MIN_FUZZY_LENGTH = 8

_NON_ALPHANUMERIC = r"[^\p{L}\p{N}]"
_DIGEST_LENGTH = 64


def intern_hiring_streaks(jobs: DataFrame) -> DataFrame:
    """Return each company's number of months with internship listings and its longest streak.

    A streak is a run of consecutive months. Ties go to the most recent streak.
    """
    active_months = (
        jobs.where(is_internship() & isnotnull("company") & isnotnull("scraped_at"))
        .select("company", month_start("scraped_at").alias("month"))
        .distinct()
    )
    # Gaps and islands: subtracting the row number gives consecutive months the same group key.
    row_number = F.row_number().over(Window.partitionBy("company").orderBy("month"))
    return (
        active_months.withColumn("streak", add_months("month", -row_number))
        .groupBy("company", "streak")
        .agg(F.count("*").alias("longest_streak"), F.min("month").alias("streak_start"))
        .groupBy("company")
        .agg(
            F.sum("longest_streak").alias("active_months"),
            F.max(struct("longest_streak", "streak_start")).alias("best"),
        )
        .select("company", "active_months", "best.*")
    )


def skill_profiles(jobs: DataFrame, min_listings: int) -> DataFrame:
    """Return skill counts for each company with at least `min_listings` listings with skills."""
    skill_counts = count_by_skill(jobs.where(isnotnull("company")), "company")
    return skill_counts.where(col("with_skills") >= min_listings)


def similar_employers(
    jobs: DataFrame, limit: int = 10, min_listings: int = 5
) -> DataFrame:
    """Find the companies with the most similar skill profiles to each internship target.

    Uses the cosine similarity of skill counts. Only the targets are compared with all companies,
    so the cost is linear in the number of companies.
    """
    # Integer sums are exact in doubles, so ties do not depend on row order.
    count = col("listings").cast("double")
    squared_norm = F.sum(count * count).over(Window.partitionBy("company"))
    profiles = materialize(
        skill_profiles(jobs, min_listings).select(
            "company", squared_norm.alias("squares"), "skill", count.alias("count")
        )
    )
    target_companies = broadcast(internship_targets(jobs).select("company"))
    targets = profiles.join(target_companies, "company", "left_semi")
    # Companies with no shared skill tie at zero, so only the first few by name can be returned.
    # An empty placeholder skill with a zero count gives them a join key.
    targets = materialize(targets.union(_add_empty_skill_counts(targets)))
    fallback_profiles = (
        _add_empty_skill_counts(profiles).orderBy("company").limit(limit + 1)
    )
    candidates = profiles.union(fallback_profiles).toDF(
        "similar_company", "its_squares", "skill", "its_count"
    )

    cosine_similarity = expr(
        "sum(count * its_count) / sqrt(max(squares * its_squares))"
    )
    rank_window = Window.partitionBy("company").orderBy(
        desc("similarity"), "similar_company"
    )
    return (
        candidates.join(targets, "skill")
        .where(col("company") != col("similar_company"))
        .groupBy("company", "similar_company")
        .agg(F.round(cosine_similarity, 6).alias("similarity"))
        .withColumn("position", F.row_number().over(rank_window))
        .where(col("position") <= limit)
        .select("company", "similar_company", "position", "similarity")
    )


def company_match_key(company: Column | str) -> Column:
    """Lowercase a company name and strip its legal suffix, whitespace and punctuation."""
    suffix = rf"(?:^|{_NON_ALPHANUMERIC})(?:{'|'.join(LEGAL_SUFFIXES)}){_NON_ALPHANUMERIC}*+\z"
    return regexp_replace(lower(company), f"{suffix}|{_NON_ALPHANUMERIC}", "")


def cluster_employer_names(jobs: DataFrame) -> DataFrame:
    """Map each company name to its most frequent variant, as `canonical_company`.

    Clusters are the connected components of matching names. Two names match if their
    `company_match_key` values are equal, or are at least `MIN_FUZZY_LENGTH` characters long and
    at edit distance 1.
    """
    names = materialize(
        jobs.where(isnotnull("company"))
        .groupBy("company")
        .agg(F.count("*").alias("listings"))
        .withColumn("form", company_match_key("company"))
        .withColumn("node", _hash_if_long("form"))
    )
    fuzzy_keys = (
        names.where(length("form") >= MIN_FUZZY_LENGTH)
        .select("form", "node")
        .distinct()
    )
    components = connected_components(_single_edit_edges(fuzzy_keys))
    # A name with no alphanumeric characters forms its own cluster.
    default_cluster = when(col("form") == "", col("company")).otherwise(col("node"))
    clustered = names.join(components, "node", "left").select(
        "company", "listings", coalesce("component", default_cluster).alias("cluster")
    )
    cluster_aggregates = {
        "most_used": F.min(struct((-col("listings")).alias("order"), "company")),
        "cluster_listings": F.sum("listings"),
    }
    return with_group_aggregates(clustered, ["cluster"], cluster_aggregates).select(
        "company",
        col("most_used.company").alias("canonical_company"),
        "listings",
        "cluster_listings",
    )


def merged_top_companies(jobs: DataFrame, limit: int = 20) -> DataFrame:
    """Return `top_companies` with name variants merged under their canonical name."""
    canonical = cluster_employer_names(jobs).select("company", "canonical_company")
    counts = aggregate_listing_counts(jobs, "company", "job_type").join(
        canonical, "company", "left"
    )
    return top_companies(
        ListingCounts(counts.withColumn("company", col("canonical_company"))), limit
    )


def _add_empty_skill_counts(profiles: DataFrame) -> DataFrame:
    return profiles.withColumns({"skill": lit(""), "count": lit(0.0)}).distinct()


def _single_edit_edges(match_keys: DataFrame) -> DataFrame:
    """Build edges that connect all match keys at edit distance 1, without pairwise comparison.

    Each key is expanded into itself and its single-character deletions. Keys that share a variant
    at the same position differ by a substitution; a variant equal to a full key indicates an
    insertion. Each group is linked to one representative node, and its size is bounded by the
    alphabet size.
    """
    deletion_variant = when(col("place") == 0, col("form")).otherwise(
        overlay("form", lit(""), "place", 1)
    )
    full_key_node = F.min(when(col("place") == 0, col("node")))
    return (
        match_keys.withColumn("place", explode(sequence(lit(0), length("form"))))
        .withColumn("variant", deletion_variant)
        .withColumn("variant", _hash_if_long("variant"))
        .withColumn("shorter", full_key_node.over(Window.partitionBy("variant")))
        .withColumn("peer", F.min("node").over(Window.partitionBy("variant", "place")))
        .select(col("node").alias("a"), coalesce("shorter", "peer").alias("b"))
    )


def _hash_if_long(column: str) -> Column:
    """Hash long values so that shuffle size does not grow quadratically with name length."""
    return when(length(column) < _DIGEST_LENGTH, col(column)).otherwise(
        sha2(column, 256)
    )
