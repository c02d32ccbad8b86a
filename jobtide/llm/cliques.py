"""Find large cliques of similar sets without pairwise comparisons.

Two sets have a Jaccard similarity of at least t if and only if the size of their symmetric
difference is at most (1 - t) / (1 + t) times the sum of their sizes. This distance satisfies the
triangle inequality, so all sets whose distance to a common *centre* is at most that fraction of
their own size form a clique. This holds for any centre: a poor one only yields a smaller clique.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    size,
    sort_array,
    struct,
    xxhash64,
)

from jobtide.sources.scratch import Workspace

# Number of lowest hashes per set used as blocking keys (anchors). An edit rarely removes them all.
_NUM_ANCHORS = 3


def find_cliques(
    workspace: Workspace, sets_df: DataFrame, threshold: Fraction, min_crowd: int
) -> DataFrame:
    """Assign a `clique` to each `node` that is close enough to a cluster centre.

    Each set has `size` elements, and `shingles` must include all those shared with another set. A
    cluster is `min_crowd` or more sets with the same anchor. Clusters with identical centres are
    merged into one clique.
    """
    anchors = F.slice(sort_array("shingles"), 1, _NUM_ANCHORS)
    anchored_df = sets_df.select(
        "node", "size", "shingles", explode(anchors).alias("anchor")
    )
    centres_df = workspace.store(
        _compute_cluster_centres(workspace, anchored_df, min_crowd)
    )

    overlap = size(array_intersect("shingles", "centre")).cast("long")
    distance = col("size") + size("centre") - 2 * overlap
    radius = (1 - threshold) / (1 + threshold)
    candidate = struct("crowd", xxhash64("centre").alias("clique"))
    # Materialize before aggregating so that AQE can split a skewed anchor's join partition.
    matches_df = workspace.store(
        anchored_df.join(centres_df, "anchor")
        .where(distance * radius.denominator <= col("size") * radius.numerator)
        .select("node", candidate.alias("choice"))
    )
    return workspace.replace(
        matches_df,
        matches_df.groupBy("node").agg(F.max("choice")["clique"].alias("clique")),
    )


def count_clique_links(workspace: Workspace, sets_df: DataFrame) -> DataFrame:
    """Return the `root` and `n_links` of each `node` that belongs to a `clique`.

    `root` is the clique's lowest node, and `n_links` is the sum of the other members' `copies`.
    """
    members_df = sets_df.where(isnotnull("clique")).select("node", "clique", "copies")
    agg_exprs = F.min("node").alias("root"), F.sum("copies").alias("total")
    cliques_df = workspace.store(members_df.groupBy("clique").agg(*agg_exprs))
    return members_df.join(cliques_df, "clique").selectExpr(
        "node", "root", "total - copies AS n_links"
    )


def _compute_cluster_centres(
    workspace: Workspace, anchored_df: DataFrame, min_crowd: int
) -> DataFrame:
    """Compute each cluster's centre: the shingles present in more than half of its sets.

    A centre is always smaller than twice the average set size.
    """
    sizes_df = anchored_df.groupBy("anchor").agg(count("*").alias("crowd"))
    return (
        anchored_df.join(
            workspace.store(sizes_df.where(col("crowd") >= min_crowd)), "anchor"
        )
        .select("anchor", "crowd", explode("shingles").alias("shingle"))
        .groupBy("anchor", "crowd", "shingle")
        .agg(count("*").alias("holders"))
        .where("2 * holders > crowd")
        .groupBy("anchor", "crowd")
        .agg(sort_array(collect_list("shingle")).alias("centre"))
    )
