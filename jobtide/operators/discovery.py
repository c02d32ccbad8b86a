"""Discover candidate entries for the skill dictionary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    count_distinct,
    element_at,
    explode,
    get,
    isnotnull,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    struct,
)

from jobtide.functions.measures import total
from jobtide.functions.text import WORD_CHAR, matches, strip
from jobtide.sources.scratch import Workspace, materialize

_SENTENCE_END = r"[.?!:](?:\s|\z)|[\n•]"
_LIST_SEPARATOR = r"[,;]\s+(?:(?:and|or)\s+)?|\s(?:/|and|or)\s+"


def discover_skills(
    jobs: DataFrame,
    dictionary: DataFrame,
    min_mentions: int = 3,
    min_known_share: float = 0.3,
) -> DataFrame:
    """Find phrases that are listed alongside known skills but are missing from the dictionary.

    Adverts name their skills in lists, so a phrase is scored by its adjacent list items:
    `known_share` is the fraction of those found in the dictionary. Duplicate summaries count once.

    `kind` classifies each candidate. A 'spelling' differs from a known phrase only in spacing,
    punctuation or a version number, and a 'variant' contains a known phrase as one of its words.
    Both include that phrase's `skill`. Anything else is a 'new_skill'.
    """
    known_phrases = dictionary.groupBy(lower("phrase").alias("known")).agg(
        F.min("skill").alias("skill")
    )
    known_neighbour_count = total("count", where=isnotnull("known"))
    with Workspace(jobs.sparkSession) as workspace:
        candidates = materialize(
            _extract_list_neighbours(workspace, jobs, known_phrases)
            .join(known_phrases, col("neighbour") == col("known"), "left")
            .groupBy("phrase")
            .agg(
                total("count", where=col("nth_neighbour") == 0).alias("mentions"),
                (known_neighbour_count / F.sum("count")).alias("known_share"),
            )
            .where(
                (col("mentions") >= min_mentions)
                & (col("known_share") >= min_known_share)
            )
            .join(known_phrases, col("phrase") == col("known"), "left_anti")
        )

    spellings = candidates.join(
        known_phrases, _normalize_phrase("phrase") == _normalize_phrase("known")
    )
    words = explode(regexp_extract_all("phrase", lit(f"{WORD_CHAR}+[+#]*"), 0))
    variants = candidates.withColumn("known", words).join(known_phrases, "known")
    best_matches = (
        spellings.withColumn("kind", lit("spelling"))
        .unionByName(variants.withColumn("kind", lit("variant")))
        .groupBy("phrase")
        .agg(F.min(struct("kind", "skill")).alias("closest"))
    )
    return candidates.join(best_matches, "phrase", "left").select(
        "phrase",
        coalesce("closest.kind", lit("new_skill")).alias("kind"),
        "closest.skill",
        "mentions",
        "known_share",
    )


def _extract_list_neighbours(
    workspace: Workspace, jobs: DataFrame, known_phrases: DataFrame
) -> DataFrame:
    """Return a row per listed `phrase` and adjacent `neighbour`, with the sentence's `count`."""
    summaries = jobs.where(col("summary") != "").select("summary").distinct()
    # Most sentences repeat across adverts, so aggregate them before splitting into list items.
    lists = workspace.store(
        summaries.select(
            explode(split(lower("summary"), _SENTENCE_END)).alias("sentence")
        )
        .groupBy("sentence")
        .count()
        .select("count", split(strip("sentence"), _LIST_SEPARATOR).alias("items"))
        .where(size("items") > 1)
        .withColumn("list", monotonically_increasing_id())
    )
    inner_items = F.slice("items", 2, size("items") - 2)
    neighbours = array(get("items", col("place") - 1), get("items", col("place") + 1))
    return (
        lists.join(_extract_boundary_items(lists, known_phrases, "first"), "list")
        .join(_extract_boundary_items(lists, known_phrases, "last"), "list")
        .withColumn("items", concat(array("first"), inner_items, array("last")))
        .select("count", "items", posexplode("items").alias("place", "phrase"))
        .where(matches("phrase", r"\p{L}"))
        .select(
            "*",
            posexplode(array_compact(neighbours)).alias("nth_neighbour", "neighbour"),
        )
    )


def _extract_boundary_items(
    lists: DataFrame, known_phrases: DataFrame, boundary: str
) -> DataFrame:
    """Extract the "first" or "last" item of each list, trimming the surrounding sentence text.

    An item such as "we use python" is trimmed to the known phrase next to the rest of the list.
    Words that border several known phrases, such as "use", act as delimiters for the other items.
    """

    def reverse_if_first(words: Column) -> Column:
        return reverse(words) if boundary == "first" else words

    def build_phrase(num_words: Column) -> Column:
        return array_join(reverse_if_first(F.slice("words", 1, num_words)), " ")

    item = element_at("items", 1 if boundary == "first" else -1)
    items = lists.select("list", reverse_if_first(split(item, " ")).alias("words"))
    max_phrase_words = (
        known_phrases.agg(F.max(size(split("known", " ")))).first()[0] or 1
    )
    longest_matches = (
        items.withColumn("words", F.slice("words", 1, max_phrase_words + 1))
        .withColumn("n", explode(sequence(lit(1), size("words"))))
        .join(known_phrases, build_phrase(col("n")) == col("known"))
        .groupBy("list")
        .agg(
            F.max(struct("n", "known", get("words", "n").alias("word"))).alias("found")
        )
    )
    context_words = longest_matches.groupBy("found.word").agg(
        count_distinct("found.known").alias("phrases")
    )
    trim_positions = (
        items.select("list", posexplode("words").alias("place", "word"))
        .join(context_words.where("phrases > 1"), "word", "semi")
        .groupBy("list")
        .agg(F.min("place").alias("cut"))
    )
    return (
        items.join(longest_matches, "list", "left")
        .join(trim_positions, "list", "left")
        .select(
            "list",
            build_phrase(coalesce("found.n", "cut", size("words"))).alias(boundary),
        )
    )


def _normalize_phrase(phrase: str) -> Column:
    """Remove trailing versions, spaces and punctuation, keeping C++ and C# distinct from C."""
    return regexp_replace(phrase, r"[\d.]+\z|[^\p{L}\p{N}+#]", "")
