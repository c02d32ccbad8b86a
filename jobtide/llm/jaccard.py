"""Exact Jaccard self-join on word shingles with adaptive prefix filtering (Wang, Li and Feng, 2012).

Each text's shingles are sorted by ascending document frequency. If a similar text can be missing at
most k of them, the prefix for m matches is the first k + m shingles, and any similar text contains
at least m of those. Each text uses the m with the lowest estimated cost, and a pair is verified
only if its prefix overlap is at least the smaller of the two m values.

Exact duplicates are collapsed before the join. So are texts with the same signature (`kind`), which
differ only in shingles that no other text contains, such as pages generated from one template.
Texts that share a prefix shingle are grouped into bounded-size blocks, and the join pairs blocks
rather than texts. A task filters and verifies one block pair (a *tile*) and emits at most one row
per text, so a near-duplicate cluster is never collected in one task or expanded into all its pairs.

Prefix filtering cannot prune a group in which every pair is similar. For large groups, `cliques`
proves the links in linear time, and their blocks are paired only with blocks outside the clique.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_distinct,
    array_max,
    array_min,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from jobtide.llm.arrays import (
    TextBatch,
    run_start_mask,
    hash_windows,
    segment_ids,
    concat_ranges,
    start_offsets,
)
from jobtide.llm.cliques import find_cliques, count_clique_links
from jobtide.llm.frames import (
    WORD_PATTERN,
    map_text_batches,
    to_list_array,
    pack_columns,
    unpack_columns,
    to_utf8,
)
from jobtide.operators.components import connected_components
from jobtide.schemas import LONG, build_schema
from jobtide.sources.scratch import Workspace, materialize

MAX_MATCHES = 8
BLOCK_SHINGLES = 1 << 17

_SHINGLES_SCHEMA = build_schema(size=LONG, shingles=ArrayType(LONG))
_LINKS_SCHEMA = build_schema(node=LONG, root=LONG, n_links=LONG)
_BLOCK_TEXTS = 128
_TILE_KEY = ("block", "other_block")


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    max_matches: int = MAX_MATCHES,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is tokenized on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    `shingle_words` words forms a single shingle. Null texts and texts without words are never
    linked; other duplicate rows are linked to each other. Shingles are compared by 64-bit hash.

    Adds `n_shingles`, `n_links` (the number of linked rows) and `component_id` (the minimum ID in
    the connected component, or null if all its IDs are null). `max_matches` limits prefix length
    and `block_shingles` limits block size; neither affects the result.

    Long texts are not truncated. All rows and columns are preserved, except that existing columns
    with the three output names are overwritten. Empty input returns an empty DataFrame.
    """
    clusters = _cluster_distinct_texts(
        docs, shingle_words, threshold, max_matches, block_shingles
    )
    return unpack_columns(
        pack_columns(docs, _text_digest()).join(clusters, "digest", "left"),
        docs,
        n_shingles=coalesce("size", lit(0)),
        component_id=coalesce("component_id", "row.doc_id"),
        n_links=coalesce("n_links", lit(0)),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the lowest ID in each connected component of `jaccard_join`.

    Among rows with the same ID and text, an arbitrary one is kept. If different texts share the
    lowest ID, or all IDs are null, the text digest breaks the tie. Texts without words are never
    linked and are kept.
    """
    clusters = _cluster_distinct_texts(
        docs, shingle_words, threshold, MAX_MATCHES, BLOCK_SHINGLES
    )
    canonical = clusters.where("leads").withColumn("id_hash", xxhash64("component_id"))
    rows = pack_columns(docs, xxhash64("doc_id").alias("id_hash"), _text_digest())
    has_no_words = ~coalesce(col("row.text").rlike(WORD_PATTERN), lit(False))
    flagged = rows.dropDuplicates(["id_hash", "digest"]).join(
        canonical, ["id_hash", "digest"], "left"
    )
    return unpack_columns(flagged.where(col("leads") | has_no_words), docs)


def with_prefix_lengths(
    shingle_sets: DataFrame, threshold: Fraction, max_matches: int
) -> DataFrame:
    """Add the lowest-cost prefix overlap (`matches`) and resulting `prefix` length to each set.

    `size` is the total shingle count. `ranked` lists the shingles shared with other sets as
    (`holders`, `shingle`), in ascending document frequency. Unshared shingles sort before these and
    can never match, so sets with too many of them are filtered out.

    The cost of a prefix is the number of entries in its posting lists plus one verification per
    candidate. Each candidate needs m of those entries, which gives an estimated candidate count.
    """
    ranked = col("ranked")
    min_overlap = _min_overlap(threshold)
    min_prefix_len = (F.size(ranked) - min_overlap + 1).cast("int")

    def count_postings(shingles: Column) -> Column:
        return aggregate(
            shingles, lit(0.0), lambda acc, item: acc + item["holders"] - 1
        )

    def estimate_cost(matches: Column) -> Column:
        postings = col("postings") + count_postings(
            F.slice(ranked, min_prefix_len + 1, matches - 1)
        )
        cost = postings + postings / matches * col("size")
        return struct(cost.alias("cost"), matches.alias("matches"))

    def frequency_sort_key(item: Column) -> Column:
        return struct(floor(log2(item["holders"])), item["shingle"].alias("shingle"))

    match_counts = sequence(lit(1), least(lit(max_matches), min_overlap).cast("int"))
    prefix = F.slice(ranked, 1, col("prefix"))
    return (
        shingle_sets.where(min_prefix_len > 0)
        .withColumn("postings", count_postings(F.slice(ranked, 1, min_prefix_len)))
        .withColumn(
            "matches", array_min(transform(match_counts, estimate_cost))["matches"]
        )
        .withColumn("prefix", min_prefix_len + col("matches") - 1)
        .withColumn("home", array_max(transform(prefix, frequency_sort_key))["shingle"])
        .withColumn("shingles", ranked["shingle"])
        .drop("ranked", "postings")
    )


def _text_digest() -> Column:
    return unhex(sha2(to_utf8("text"), 256)).alias("digest")


def _cluster_distinct_texts(
    docs: DataFrame, width: int, threshold: float, max_matches: int, block_shingles: int
) -> DataFrame:
    """Run the similarity join and return one row per distinct text that contains words."""
    if not 0 < threshold <= 1 or min(width, max_matches, block_shingles) < 1:
        raise ValueError("Need a threshold above 0 and up to 1, and sizes of 1 or more")
    threshold_ratio = Fraction(threshold).limit_denominator(1_000_000)
    keyed_docs = docs.select("doc_id", "text", _text_digest())
    with Workspace(docs.sparkSession) as workspace:
        texts = _distinct_texts(workspace, keyed_docs, width, threshold_ratio)
        shingle_sets = _shared_shingles(workspace, keyed_docs, texts, width)
        shingle_sets = workspace.store(
            with_prefix_lengths(shingle_sets, threshold_ratio, max_matches).withColumn(
                "kind", _shingle_set_signature()
            )
        )
        distinct_sets = workspace.store(_dedup_shingle_sets(shingle_sets))
        sets_with_cliques = distinct_sets.join(
            find_cliques(workspace, distinct_sets, threshold_ratio, _BLOCK_TEXTS),
            "node",
            "left",
        )
        tile_members = _candidate_tiles(
            workspace, sets_with_cliques, threshold_ratio, block_shingles
        ).join(distinct_sets, "node")
        # Tile sizes are heavily skewed. Range partitioning balances them; hash partitioning would not.
        tiles = tile_members.repartitionByRange(*_TILE_KEY).groupBy(*_TILE_KEY)
        verified_links = tiles.applyInArrow(
            lambda tile: _verify_tile(tile, threshold_ratio), _LINKS_SCHEMA
        )
        links = workspace.store(
            verified_links.union(count_clique_links(workspace, sets_with_cliques))
        )
        linked_texts = workspace.store(
            _linked_texts(shingle_sets, distinct_sets, links, threshold_ratio)
        )
        edges = links.union(linked_texts).selectExpr("node AS a", "root AS b")
        return materialize(
            _classes(
                workspace,
                texts,
                linked_texts,
                connected_components(edges, workspace.store),
            )
        )


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum overlap a set of `size` shingles needs to reach `threshold`."""
    numerator, denominator = threshold.as_integer_ratio()
    return expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")


def _compute_shingles(texts: list[str], width: int, share: float = 1.0) -> dict:
    """Count each text's distinct shingles and list those in the lowest `share` of the hash range."""
    text_batch = TextBatch(texts)
    words = text_batch.words()
    word_hashes = words.hashes(
        text_batch.each(
            lambda char: ord(char.lower() if char.isascii() else char), np.uint32
        )
    )
    widths = np.minimum(words.per_text, width)
    word_offsets = start_offsets(words.per_text)
    counts = np.where(widths > 0, words.per_text - widths + 1, 0)
    shingle_offsets = start_offsets(counts)
    shingles = np.empty(counts.sum(), np.uint64)
    for length in np.unique(widths):
        mask = widths == length
        window_hashes = hash_windows(
            word_hashes, concat_ranges(word_offsets[mask], counts[mask]), length
        )
        shingles[concat_ranges(shingle_offsets[mask], counts[mask])] = window_hashes
    for text_shingles in np.split(shingles, shingle_offsets[1:]):
        text_shingles.sort()

    text_indices = segment_ids(counts)
    is_distinct = run_start_mask(shingles) | run_start_mask(text_indices)
    is_sampled = is_distinct & (shingles >> 32 < round(share * 2**32))
    lengths = np.bincount(text_indices[is_sampled], minlength=len(texts))
    return {
        "size": np.bincount(text_indices[is_distinct], minlength=len(texts)),
        "shingles": to_list_array(shingles[is_sampled].view(np.int64), lengths),
    }


def _distinct_texts(
    workspace: Workspace, keyed_docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Assign a `node` ID to each distinct text with words, and flag join candidates as `may_link`.

    A text cannot reach the threshold if too many of its shingles occur in no other text. For most
    texts, sampling one hash range is enough to show this, which avoids shuffling the other shingles.
    """
    sample_shingles = partial(
        _compute_shingles, width=width, share=float(2 * (1 - threshold))
    )
    sampled_sets = workspace.store(
        map_text_batches(keyed_docs, "text", sample_shingles, _SHINGLES_SCHEMA)
        .where("size > 0")
        .groupBy("digest", "size")
        .agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            any_value("shingles").alias("shingles"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    unshared_counts = (
        sampled_sets.select("node", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .where("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("unshared"))
    )
    may_link = col("size") - coalesce("unshared", lit(0)) >= _min_overlap(threshold)
    flagged = sampled_sets.join(unshared_counts, "node", "left").withColumn(
        "may_link", may_link
    )
    return workspace.replace(sampled_sets, flagged.drop("shingles", "unshared"))


def _shared_shingles(
    workspace: Workspace, keyed_docs: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """Return each candidate with the shingles it shares with others, rarest first, as `ranked`."""
    candidate_keys = texts.where("may_link").select(
        struct("digest", col("first_id").alias("doc_id")).alias("key"), "node", "copies"
    )
    candidate_docs = keyed_docs.select(
        struct("digest", "doc_id").alias("key"), "text"
    ).join(candidate_keys, "key")
    compute_shingles = partial(_compute_shingles, width=width)
    shingle_sets = workspace.store(
        map_text_batches(
            candidate_docs.dropDuplicates(["key"]),
            "text",
            compute_shingles,
            _SHINGLES_SCHEMA,
        ).drop("key", "text")
    )
    postings = shingle_sets.select(
        "node", "copies", "size", explode("shingles").alias("shingle")
    )
    doc_frequencies = workspace.store(
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .where("holders > 1")
    )
    return (
        postings.join(doc_frequencies, "shingle")
        .groupBy("node", "copies", "size")
        .agg(sort_array(collect_list(struct("holders", "shingle"))).alias("ranked"))
    )


def _shingle_set_signature() -> Column:
    return array(xxhash64("size", "shingles"), xxhash64("shingles", "size"))


def _dedup_shingle_sets(shingle_sets: DataFrame) -> DataFrame:
    """Deduplicate sets by signature (`kind`), keeping the lowest `node` and summing `copies`.

    Sets with the same signature are equally similar to every other set, so one can represent all.
    """
    common_columns = (
        any_value(name).alias(name)
        for name in shingle_sets.drop("kind", "node", "copies").columns
    )
    aggregates = F.min("node").alias("node"), F.sum("copies").alias("copies")
    return shingle_sets.groupBy("kind").agg(*aggregates, *common_columns)


def _candidate_tiles(
    workspace: Workspace,
    shingle_sets: DataFrame,
    threshold: Fraction,
    block_shingles: int,
) -> DataFrame:
    """Return the candidate nodes of each block pair with enough prefix overlap.

    The blocking key combines `clique`, which may be null, with `home`, the most frequent shingle
    in the set's prefix.
    """
    shingle_sets = shingle_sets.withColumn("home", xxhash64("home", "clique"))
    weight = greatest(F.size("shingles") / block_shingles, lit(1 / _BLOCK_TEXTS))
    block_counts = workspace.store(
        shingle_sets.groupBy("home").agg(ceil(F.sum(weight)).alias("blocks"))
    )
    block_id = xxhash64("home", pmod(xxhash64("node"), col("blocks")))
    postings = workspace.store(
        shingle_sets.join(block_counts, "home")
        .withColumn("shingle", explode(F.slice("shingles", 1, col("prefix"))))
        .groupBy("shingle", "clique", block_id.alias("block"))
        .agg(
            sort_array(collect_list("node")).alias("nodes"),
            F.min("matches").alias("matches"),
            F.min(_min_overlap(threshold)).alias("needed"),
            F.max("size").alias("size"),
        )
    )

    def collect_distinct_nodes(column: str) -> Column:
        return array_distinct(flatten(collect_set(column))).alias(column)

    return (
        _pair_postings(postings)
        .where("size >= other_needed AND other_size >= needed")
        .groupBy(*_TILE_KEY)
        .agg(
            (count("*") >= F.min(least("matches", "other_matches"))).alias("enough"),
            collect_distinct_nodes("nodes"),
            collect_distinct_nodes("other_nodes"),
        )
        .where("enough")
        .select(
            "*", posexplode(array_union("nodes", "other_nodes")).alias("place", "node")
        )
        .select(*_TILE_KEY, "node", (col("place") < F.size("nodes")).alias("is_left"))
    )


def _pair_postings(postings: DataFrame) -> DataFrame:
    """Pair blocks once per shared shingle, without ever joining two blocks of the same clique."""
    other_postings = postings.toDF(
        "shingle", *(f"other_{name}" for name in postings.columns[1:])
    )
    is_ordered_pair = expr(
        "block < other_block OR (block = other_block AND size(nodes) > 1)"
    )
    non_clique_pairs = postings.where(isnull("clique")).join(other_postings, "shingle")
    cross_clique_pairs = (
        postings.join(
            other_postings.select("shingle", "other_clique").distinct(), "shingle"
        )
        .where("clique < other_clique")
        .join(other_postings, ["shingle", "other_clique"])
    )
    return non_clique_pairs.where(
        is_ordered_pair | isnotnull("other_clique")
    ).unionByName(cross_clique_pairs)


def _verify_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Verify a tile's pairs and return each linked node with its local `root` and `n_links`."""
    node, size, copies, matches, prefix, is_left = (
        tile[name].to_numpy()
        for name in ("node", "size", "copies", "matches", "prefix", "is_left")
    )
    shingles = tile["shingles"].combine_chunks()
    lengths = shingles.value_lengths().to_numpy().astype(np.int64)
    codes = np.unique(shingles.flatten().to_numpy(), return_inverse=True)[1]
    prefix_codes = np.unique(
        codes[concat_ranges(start_offsets(lengths), prefix)], return_inverse=True
    )[1]
    shingle_bits = _build_bitsets(codes, lengths)
    prefix_bits = _build_bitsets(prefix_codes, prefix)

    left_rows = np.flatnonzero(is_left)
    right_rows = np.flatnonzero(~is_left)
    n_links = np.zeros(len(node), np.int64)
    root = node.copy()
    for i, row in enumerate(left_rows):
        candidates = right_rows if right_rows.size else left_rows[i + 1 :]
        prefix_overlap = np.bitwise_count(
            prefix_bits[candidates] & prefix_bits[row]
        ).sum(axis=1, dtype=np.int64)
        candidates = candidates[
            prefix_overlap >= np.minimum(matches[candidates], matches[row])
        ]
        overlap = np.bitwise_count(shingle_bits[candidates] & shingle_bits[row]).sum(
            axis=1, dtype=np.int64
        )
        union_size = size[candidates] + size[row] - overlap
        linked_rows = candidates[
            overlap * threshold.denominator >= union_size * threshold.numerator
        ]
        if linked_rows.size:
            n_links[linked_rows] += copies[row]
            n_links[row] += copies[linked_rows].sum()
            roots = np.unique(root[np.append(linked_rows, row)])
            root[np.isin(root, roots)] = roots[0]
    return pa.table({"node": node, "root": root, "n_links": n_links}).filter(
        n_links > 0
    )


def _build_bitsets(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Split small integer `codes` into segments of `lengths` and encode each as a bitset row."""
    bitsets = np.zeros((len(lengths), codes.max() // 64 + 1), np.uint64)
    np.add.at(
        bitsets, (segment_ids(lengths), codes >> 6), 1 << (codes & 63).astype(np.uint64)
    )
    return bitsets


def _linked_texts(
    shingle_sets: DataFrame,
    distinct_sets: DataFrame,
    links: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Return each linked text with `n_links` and its signature's representative node as `root`."""
    overlap = F.size("shingles").cast("long")
    union_size = 2 * col("size") - overlap
    has_internal_links = (
        overlap * threshold.denominator >= union_size * threshold.numerator
    )
    external_link_counts = links.groupBy("node").agg(F.sum("n_links").alias("outside"))
    signature_links = distinct_sets.join(external_link_counts, "node", "left").select(
        "kind",
        col("node").alias("root"),
        "outside",
        when(has_internal_links, col("copies")).alias("within"),
    )
    n_links = expr("ifnull(outside, 0) + ifnull(within - copies, 0) AS n_links")
    return (
        shingle_sets.join(signature_links, "kind")
        .select("node", "root", n_links)
        .where("n_links > 0")
    )


def _classes(
    workspace: Workspace,
    texts: DataFrame,
    linked_texts: DataFrame,
    components: DataFrame,
) -> DataFrame:
    """Return each distinct text's `size`, `component_id`, `n_links` and canonical flag (`leads`)."""
    clustered_texts = workspace.store(
        texts.join(components, "node", "left")
        .join(linked_texts.drop("root"), "node", "left")
        .withColumn("component", coalesce("component", "node"))
        .withColumn("n_links", coalesce("n_links", lit(0)) + col("copies") - 1)
    )
    min_key = F.min(struct(isnull("first_id").alias("unnamed"), "first_id", "digest"))
    canonical = workspace.store(
        clustered_texts.groupBy("component").agg(min_key.alias("leader"))
    )
    return clustered_texts.join(canonical, "component").selectExpr(
        "digest",
        "size",
        "n_links",
        "leader.first_id AS component_id",
        "digest = leader.digest AS leads",
    )
