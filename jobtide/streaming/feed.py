"""Streaming file source for a Parquet landing directory."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Feed:
    """The landing and checkpoint directories of one streaming job.

    `files_per_batch` limits how much is reprocessed after a failure; the default is unlimited.
    `state_partitions` is the number of state store partitions and defaults to the session's
    shuffle partitions. It cannot be changed after the job first starts.
    """

    landing_dir: str
    checkpoint_dir: str
    files_per_batch: int | None = None
    state_partitions: int | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the landing directory recursively as a streaming DataFrame."""
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.landing_dir)

    def drain(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Run `process_batch` on each available micro-batch and return the terminated query.

        Interrupted batches are replayed, so `process_batch` must be idempotent.
        """
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self.checkpoint_dir)
            .trigger(availableNow=True)
            .foreachBatch(lambda batch_df, _: process_batch(batch_df))
        )
        with _override_shuffle_partitions(
            stream_df.sparkSession, self.state_partitions
        ):
            query = writer.start()
        query.awaitTermination()
        return query


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily override the number of shuffle partitions.

    A streaming query copies the session config at startup, so this only needs to wrap `start()`.
    """
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, partitions or original_value)
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)
