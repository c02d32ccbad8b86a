"""Mix sources according to target weights, using only built-in Spark functions.

Each source is treated as a stream of words: its documents are reshuffled for every epoch and
concatenated up to the source's target word count. The stream is split into fixed-size blocks. Slot
i of the mix is assigned to the source whose cumulative weight interval contains the i-th point of
the van der Corput sequence. A source's k-th slot receives its k-th block. The sequence has low
discrepancy, so every contiguous range of slots approximates the target source proportions.

Windows cover per-source aggregates or a single bucket, never all of a source's documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    conv,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_count,
    reverse,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from jobtide.llm.frames import WORD_PATTERN, pack_columns, unpack_columns
from jobtide.sources.scratch import Workspace, materialize

# Bin size for the range join between sequence points and source intervals.
_CELL_POINTS = 1 << 8


@dataclass(frozen=True)
class DatasetMix:
    """The three DataFrames that describe a dataset mix.

    `sources` holds each source's `weight`, `source_size` and `target`. `schedule` defines the mix,
    ordered by `slot` and `slot_offset`: each row selects `n_words` of a document, starting at
    `first_word`, in that source's `epoch`. `documents` holds each document's word count (`size`)
    and sampled word count (`taken`). `text_hash` distinguishes documents with the same ID.
    """

    sources: DataFrame
    schedule: DataFrame
    documents: DataFrame


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from `cycle` round-robin to sources sorted by code point, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weights = array(*(lit(float(weight)) for weight in cycle))
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", weights[source_index % len(cycle)])
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.5,
    max_epochs: int = 2,
    block_words: int = 1024,
    seed: int = 0,
    bucket_rows: int = 1 << 8,
) -> DatasetMix:
    """Sample `volume` times the corpus word count according to `weights` (`source`, `weight`).

    Each source is capped at `max_epochs` times its size, and any shortfall is redistributed to the
    others by weight. Targets are met to the nearest word, so one document per source may be
    truncated. Slot numbers are not consecutive, and a source's last block may be partial.

    Null is treated as a regular source. Sources without a positive weight and texts without words
    contribute nothing. The result is deterministic for a given input and `seed`, regardless of
    partitioning. `bucket_rows` is the minimum bucket size for ranking and does not affect the mix.

    Each row counts as a document, even with a null or duplicate ID, and long documents span several
    blocks. Only `doc_id`, `text` and `source` are used. Empty input produces an empty mix.
    """
    if volume < 0 or min(max_epochs, block_words, bucket_rows) < 1:
        raise ValueError(
            "Need a volume of 0 or more, and epochs, blocks and buckets of 1 or more"
        )
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            xxhash64("text").alias("text_hash"),
            word_count.alias("size"),
            monotonically_increasing_id().alias("row"),
        )
    )
    sources = materialize(
        _compute_source_targets(doc_sizes, weights, volume, max_epochs, block_words)
    )
    docs_with_targets = _join_on_source(doc_sizes, sources)
    n_blocks = sources.agg(F.sum("blocks")).first()[0] or 0
    with Workspace(docs.sparkSession) as workspace:
        blocks = _split_into_blocks(
            workspace, docs_with_targets, block_words, seed, bucket_rows
        )
        slots = _assign_slots(workspace, sources, n_blocks, bucket_rows)
        schedule = materialize(
            slots.join(blocks, ["stream", "block"]).drop("stream", "block")
        )

    doc_usage = schedule.groupBy("row").agg(
        F.sum("n_words").alias("taken"), (F.max("epoch") + 1).alias("epochs")
    )
    documents = docs_with_targets.join(doc_usage, "row", "left").fillna(
        0, ["taken", "epochs"]
    )
    return DatasetMix(
        sources.select("source", "weight", "source_size", "target"),
        schedule.drop("row"),
        documents.select(
            *doc_sizes.drop("row").columns, "source_size", "target", "taken", "epochs"
        ),
    )


def get_mixed_documents(docs: DataFrame, mix: DatasetMix) -> DataFrame:
    """Return each row of `docs`, untruncated, once per epoch in which the mix samples it.

    Rows with the same ID, source and text are all represented by one arbitrary row among them.
    """

    def join_keys(text_hash: Column | str) -> tuple[Column, Column]:
        return xxhash64("doc_id").alias("id"), xxhash64("source", text_hash).alias(
            "content"
        )

    sampled = mix.documents.where("epochs > 0")
    copy_counts = sampled.groupBy(*join_keys("text_hash")).agg(
        F.sum("epochs").alias("copies")
    )
    deduplicated = pack_columns(docs, *join_keys(xxhash64("text"))).dropDuplicates(
        ["id", "content"]
    )
    joined = deduplicated.join(copy_counts, ["id", "content"])
    return unpack_columns(
        joined.select("row", explode(sequence(lit(1), "copies"))), docs
    )


def _join_on_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    condition = col("source").eqNullSafe(col("other_source"))
    renamed = right.withColumnRenamed("source", "other_source")
    return left.join(renamed, condition, how).drop("other_source")


def _compute_source_targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    volume: float,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Compute each source's `target`, its `words` and `blocks` counts, and its interval start."""
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("source_rows")
    )
    source_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    weight = col("weight")
    cap = (col("source_size") * max_epochs).cast("double")

    # Water-filling: sources reach their caps in this order. Each row computes a level (words per
    # unit weight) assuming all earlier sources are capped. The maximum is the actual level.
    fill_window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "source")
    full_window = fill_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    words_left = F.sum("source_size").over(full_window) * volume - (
        F.sum(cap).over(fill_window) - cap
    )
    weight_left = (
        F.sum(weight).over(full_window) - F.sum(weight).over(fill_window) + weight
    )
    level = coalesce(F.max("level").over(full_window), lit(0.0))
    return (
        _join_on_source(totals, source_weights, "left")
        .withColumn("weight", greatest(weight, lit(0.0)))
        .withColumn("level", when(weight > 0, words_left / weight_left))
        .withColumn("target", least(cap, level * weight))
        .withColumn("words", F.round("target").cast("long"))
        .withColumn("blocks", ceil(col("words") / block_words))
        .withColumn("first_point", F.sum("blocks").over(fill_window) - col("blocks"))
        .withColumn("stream", row_number().over(fill_window))
        .drop("level")
    )


def _split_into_blocks(
    workspace: Workspace,
    docs_with_targets: DataFrame,
    block_words: int,
    seed: int,
    bucket_rows: int,
) -> DataFrame:
    """Split documents at block boundaries, returning one row per segment of a `stream`'s `block`."""
    epochs = sequence(lit(0), ceil(col("words") / col("source_size")) - 1)
    shuffle_key = shiftrightunsigned(
        xxhash64(lit(seed), "epoch", "doc_id", "text_hash"), 32
    )
    n_buckets = _bucket_count(col("source_rows"), bucket_rows)
    shuffled = (
        docs_with_targets.where("size > 0 AND words > 0")
        .withColumn("epoch", explode(epochs))
        .withColumn("draw", shuffle_key)
        .withColumn(
            "bucket", col("epoch") * n_buckets + shiftright(shuffle_key * n_buckets, 32)
        )
    )
    order_by = ["draw", "doc_id", "text_hash", "row"]
    with_offsets = _with_prefix_sum(workspace, shuffled, order_by, col("size"), "start")

    start = col("start")
    block_start = col("block") * block_words
    end = least(start + col("size"), "words")
    block_ids = sequence(floor(start / block_words), floor((end - 1) / block_words))
    segment_start = greatest(start, block_start)
    segment_end = least(end, block_start + block_words)
    return (
        with_offsets.where("start < words")
        .withColumn("block", explode(block_ids))
        .select(
            "stream",
            "block",
            (segment_start - block_start).alias("slot_offset"),
            "source",
            "epoch",
            "row",
            "doc_id",
            "text_hash",
            (segment_start - start).alias("first_word"),
            (segment_end - segment_start).alias("n_words"),
        )
    )


def _assign_slots(
    workspace: Workspace, sources: DataFrame, n_blocks: int, bucket_rows: int
) -> DataFrame:
    """Return each `slot` whose point is in a source's interval, with its per-source rank as `block`.

    The first 2^b points, scaled by 2^b, are the bit-reversal permutation of the integers below 2^b.
    An interval whose length is the source's block count therefore gets exactly one slot per block.
    """
    n_bits = max(n_blocks - 1, 1).bit_length()
    point = conv(reverse(lpad(F.bin("id"), n_bits, "0")), 2, 10).cast("long")
    points = sources.sparkSession.range(1 << n_bits).select(
        col("id").alias("slot"),
        point.alias("point"),
        floor(point / _CELL_POINTS).alias("cell"),
    )
    first_point = col("first_point")
    last_point = col("first_point") + col("blocks") - 1
    cells = sequence(
        floor(first_point / _CELL_POINTS), floor(last_point / _CELL_POINTS)
    )
    intervals = sources.where("blocks > 0").withColumn("cell", explode(cells))
    bucket = floor(
        col("slot") / (1 << n_bits) * _bucket_count(col("blocks"), bucket_rows)
    )
    assigned_slots = (
        points.join(intervals, "cell")
        .where(col("point").between(first_point, last_point))
        .select("slot", "stream", bucket.alias("bucket"))
    )
    return _with_prefix_sum(workspace, assigned_slots, ["slot"], lit(1), "block").drop(
        "bucket"
    )


def _bucket_count(n_rows: Column, bucket_rows: int) -> Column:
    """Return the number of buckets for a target bucket size of max(sqrt(n_rows), bucket_rows)."""
    return ceil(n_rows / greatest(sqrt(n_rows), lit(bucket_rows)))


def _with_prefix_sum(
    workspace: Workspace,
    df: DataFrame,
    order_by: Sequence[str],
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add the exclusive prefix sum of `value` per stream, ordered by bucket and then `order_by`."""
    bucket_offset = F.sum("total").over(
        Window.partitionBy("stream").orderBy("bucket")
    ) - col("total")
    totals = df.groupBy("stream", "bucket").agg(F.sum(value).alias("total"))
    offsets = workspace.store(
        totals.select("stream", "bucket", bucket_offset.alias(output_column))
    )
    local_offset = (
        F.sum(value).over(Window.partitionBy("stream", "bucket").orderBy(*order_by))
        - value
    )
    return df.join(offsets, ["stream", "bucket"]).withColumn(
        output_column, col(output_column) + local_offset
    )
