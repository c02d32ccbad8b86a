"""Label listings using user-supplied keyword rules and skill dictionaries.

Candidate pairs come from a join on each entry's prefix and are then checked for an exact match.
Spark broadcasts the lookup table if it is small enough and uses a shuffle join otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    contains,
    count_distinct,
    explode,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    startswith,
    struct,
    substring,
)

from jobtide.functions.text import WORD_CHAR, matches
from jobtide.operators.cleaning import LISTING_KEY
from jobtide.sources.scratch import materialize

UNMATCHED_LABEL = "Other"

# Maximum length of the keyword prefix used as the join key.
_MAX_NGRAM_LENGTH = 3
# A phrase's join key is its first word, or its first character if that is a non-word character.
_FIRST_TOKEN_PATTERN = f"(?:{WORD_CHAR}++|.)"


def classify_with_rules(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Label each listing per rule set, using the lowest `rule_id` whose keyword is in the title.

    Matching is literal and case-insensitive. Unmatched listings are labelled 'Other'.
    """
    titles = raw.select(*LISTING_KEY, lower("title").alias("text"))
    keywords = (
        rules.where("keyword != ''")
        .withColumn("keyword", lower("keyword"))
        .withColumn("gram", substring("keyword", 1, _MAX_NGRAM_LENGTH))
    )
    best_matches = (
        titles.select("text")
        .distinct()
        .withColumn("gram", explode(_extract_ngrams("text")))
        .join(keywords, "gram")
        .where(contains("text", col("keyword")))
        .groupBy("text", "rule_set")
        .agg(F.min(struct("rule_id", "label")).alias("rule"))
    )
    return (
        titles.distinct()
        .withColumn("rule_sets", rules.agg(collect_set("rule_set")).scalar())
        .withColumn("rule_set", explode("rule_sets"))
        .join(materialize(best_matches), ["text", "rule_set"], "left")
        .select(
            *LISTING_KEY,
            "rule_set",
            "rule.rule_id",
            coalesce("rule.label", lit(UNMATCHED_LABEL)).alias("label"),
        )
    )


def extract_dictionary_skills(raw: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return one row per listing and skill with a whole-word phrase match in the summary.

    `phrases_found` is the number of distinct phrases matched for the skill.
    """
    phrases = dictionary.select(lower("phrase").alias("phrase"), "skill").where(
        "phrase != ''"
    )
    max_length = phrases.agg(F.max(length("phrase"))).first()[0] or 0
    # At each possible phrase start, capture enough text for any phrase plus the next character.
    snippet_pattern = (
        f"(?s)(?<!{WORD_CHAR})(?=(.{{1,{max_length + 1}}})){_FIRST_TOKEN_PATTERN}"
    )
    snippets = regexp_extract_all(lower("summary"), lit(snippet_pattern), 1)
    next_char = substring("stretch", length("phrase") + 1, 1)
    return (
        raw.select(*LISTING_KEY, explode(snippets).alias("stretch"))
        .join(
            phrases, _extract_first_token("stretch") == _extract_first_token("phrase")
        )
        .where(startswith("stretch", col("phrase")) & ~matches(next_char, WORD_CHAR))
        .groupBy(*LISTING_KEY, "skill")
        .agg(count_distinct("phrase").alias("phrases_found"))
    )


def _extract_ngrams(column: str) -> Column:
    """Return the distinct character n-grams of length 1 to `_MAX_NGRAM_LENGTH`."""
    patterns = (f"(?s)(?=(.{{{size}}}))." for size in range(1, _MAX_NGRAM_LENGTH + 1))
    return array_distinct(
        concat(*(regexp_extract_all(column, lit(p), 1) for p in patterns))
    )


def _extract_first_token(column: str) -> Column:
    return regexp_extract(column, f"(?s){_FIRST_TOKEN_PATTERN}", 0)
