"""Cluster employers by their skill profiles."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_distinct,
    from_json,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
)

from jobtide.operators.employers import skill_profiles
from jobtide.operators.scaling import add_row_numbers
from jobtide.operators.vacancies import UNNAMED_COMPANY
from jobtide.schemas import build_schema
from jobtide.sources.scratch import Workspace, materialize

SEED = 7


@dataclass(frozen=True)
class Segmentation:
    """Employer segment assignments and segment centroids.

    `members` has a row per company, with its `distance` from the segment centroid.
    `segments` has a row per segment and skill, with the number of `companies` and the `mean_share`.
    """

    members: DataFrame
    segments: DataFrame


def segment_employers(
    jobs: DataFrame, segments: int = 6, min_listings: int = 10
) -> Segmentation:
    """Cluster named companies with k-means, by the share of their listings that have each skill."""
    profiles = skill_profiles(
        jobs.where(col("company") != UNNAMED_COMPANY), min_listings
    )
    with Workspace(jobs.sparkSession) as workspace:
        shares = workspace.store(
            profiles.selectExpr(
                "company",
                "with_skills AS listings",
                "skill",
                "listings / with_skills AS share",
            )
        )
        shares = materialize(
            shares.join(_assign_segments(workspace, shares, segments), "company")
        )

    segment_sizes = shares.groupBy("segment").agg(
        count_distinct("company").alias("companies")
    )
    centroids = materialize(
        shares.groupBy("segment", "skill")
        .agg(F.sum("share").alias("share"))
        .join(broadcast(segment_sizes), "segment")
        .selectExpr("segment", "companies", "skill", "share / companies AS mean_share")
    )
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(col("mean_share") ** 2).alias("of_mean")
    )
    # |p - m|^2 = |m|^2 + p . (p - 2m), which needs only the company's non-zero skill shares.
    squared_distance = col("of_mean") + F.sum(
        col("share") * (col("share") - 2 * col("mean_share"))
    )
    members = (
        shares.join(centroids, ["segment", "skill"])
        .join(broadcast(squared_norms), "segment")
        .groupBy("company", "listings", "segment", "of_mean")
        .agg(sqrt(greatest(squared_distance, lit(0.0))).alias("distance"))
        .drop("of_mean")
    )
    return Segmentation(members, centroids)


def _assign_segments(
    workspace: Workspace, shares: DataFrame, segments: int
) -> DataFrame:
    """Assign each company a `segment` by clustering sparse vectors with one dimension per skill."""
    skill_index = add_row_numbers(
        shares.select("skill").distinct(), ["skill"], "index", 0, workspace.store
    )
    entry = struct(col("index").cast("int").alias("index"), "share")
    profiles = workspace.store(
        shares.join(skill_index, "skill")
        .groupBy("company")
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    # k-means fails with fewer than two distinct points.
    if profiles.select("entries").distinct().limit(2).count() < 2:
        return profiles.select("company", lit(0).alias("segment"))
    vectors = profiles.withColumn(
        "features", _sparse_vector(skill_index.count(), col("entries"))
    )
    k_means = KMeans(
        k=segments, seed=SEED, maxIter=30, tol=0.005, predictionCol="segment"
    )
    return k_means.fit(vectors).transform(vectors).select("company", "segment")


def _sparse_vector(size: int, entries: Column) -> Column:
    """Build a sparse vector via JSON to stay in the JVM, as Spark has no built-in function for it."""
    fields = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        entries["index"].alias("indices"),
        entries["share"].alias("values"),
    )
    vector_json = to_json(struct(fields.alias("vector")))
    return from_json(vector_json, build_schema(vector=VectorUDT()))["vector"]
