"""DataFrame utilities that preserve parallelism on large or skewed data."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    broadcast,
    col,
    desc,
    explode,
    isnotnull,
    monotonically_increasing_id,
    octet_length,
    shiftleft,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from jobtide.sources.scratch import Store, materialize

# Approximate row count above which a key is treated as hot and spread across tasks.
HOT_KEY_ROW_THRESHOLD = 25_000
# Data whose size depends on the input is broadcast only within both of these limits.
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 << 20
# Arrow batch size for Python workers, unless the session already configures one.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 22

# `monotonically_increasing_id` stores the row index within a partition in this many low bits.
_ROW_BITS = 33
# Expected number of sampled rows for a key at the hot key threshold. Sets the sampling rate.
_SAMPLE_ROWS = 100


def prepend_key_hash(keys: Sequence[str]) -> list[Column | str]:
    """Prepend a hash to the grouping keys to speed up sort-based aggregation.

    The groups are unchanged. Spark's fast prefix comparison covers only the first eight bytes of
    the sort key, which vary little across titles, URLs and run ids.
    """
    return [xxhash64(*keys), *keys]


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    hot_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Add group aggregates to each row, as a skew-resistant alternative to a window over `keys`.

    Hot keys are aggregated map-side and their results broadcast, so their rows can be salted.
    All other keys use the window. Results are exact either way. The rows should be distinct,
    since the salt is a hash of the row's content.
    """
    keyed = rows.withColumns(
        {"_group": struct(*keys), "_scatter": xxhash64(*rows.columns)}
    )
    hot_aggregates = (
        keyed.join(broadcast(_detect_hot_keys(keyed, hot_rows)), "_group")
        .groupBy("_group")
        .agg(
            struct(*(expr.alias(name) for name, expr in aggregates.items())).alias(
                "_hot"
            )
        )
    )
    is_hot = isnotnull("_hot")
    salt = when(is_hot, col("_scatter")).otherwise(xxhash64(*keys))
    salted_window = Window.partitionBy("_salt", *keys)
    aggregate_columns = {
        name: when(is_hot, col(f"_hot.{name}")).otherwise(expr.over(salted_window))
        for name, expr in aggregates.items()
    }
    salted = keyed.join(broadcast(hot_aggregates), "_group", "left").withColumn(
        "_salt", salt
    )
    return salted.withColumns(aggregate_columns).select(*rows.columns, *aggregates)


def add_row_numbers(
    rows: DataFrame,
    order_by: Sequence[str],
    name: str,
    start: int = 1,
    store: Store = materialize,
) -> DataFrame:
    """Add consecutive row numbers by `order_by`, a unique key, without a single-partition sort.

    Rows are numbered within sorted range partitions, then offset by the row count of the preceding
    partitions. The partitions are materialized first because their bounds come from sampling.
    """
    partitioned = store(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_place", monotonically_increasing_id())
    ).withColumn("_range", shiftright("_place", _ROW_BITS))
    preceding_rows = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offset = preceding_rows + start - shiftleft("_range", _ROW_BITS)
    # One row per shuffle partition.
    offsets = (
        partitioned.groupBy("_range").count().select("_range", offset.alias("_shift"))
    )
    return partitioned.join(broadcast(offsets), "_range").select(
        (col("_place") + col("_shift")).alias(name), *rows.columns
    )


def with_costly_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even if it is filtered on.

    Predicate pushdown inlines a regular column's expression into every filter that references it.
    Spark cannot do this with the output of a generator.
    """
    return rows.withColumn(name, explode(array(value)))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already sets a limit.

    Spark's default is 64 MB, and both the JVM and Python hold several copies of a batch.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def drop_nearby_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle.

    Streaming `dropDuplicates` has no map-side step, so a heavily duplicated row would overload
    one task.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            yield from pa.table(batch).group_by(batch.schema.names).aggregate(
                []
            ).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def top(rows: DataFrame, measure: str, key: str, limit: int) -> DataFrame:
    """Return the top `limit` rows by `measure`, breaking ties by `key` ascending, nulls first."""
    return rows.orderBy(desc(measure), asc_nulls_first(key)).limit(limit)


def _detect_hot_keys(keyed: DataFrame, hot_rows: int) -> DataFrame:
    """Detect hot keys by sampling, keeping the most frequent that fit the broadcast limits."""
    sample_interval = max(hot_rows // _SAMPLE_ROWS, 1)
    cumulative_bytes = F.sum(octet_length(to_json("_group"))).over(
        Window.orderBy(desc("count"), "_group")
    )
    return (
        keyed.where(col("_scatter") % sample_interval == 0)
        .groupBy("_group")
        .count()
        .where(col("count") * sample_interval > hot_rows)
        .transform(top, "count", "_group", MAX_BROADCAST_ROWS)
        .withColumn("bytes", cumulative_bytes)
        .where(col("bytes") <= MAX_BROADCAST_BYTES)
        .select("_group")
    )
