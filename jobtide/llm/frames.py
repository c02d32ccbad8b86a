"""Apply NumPy functions to text columns in bounded chunks and attach the results to documents."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobtide.llm.arrays import batch_slices
from jobtide.operators.scaling import configure_arrow_batch_size

# A task's working memory is a small multiple of this size, plus the longest text.
CHUNK_BYTES = 1 << 18
# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Names of the two columns returned by `document_key`.
DOCUMENT_KEY = ("doc", "checksum")

Columns = Mapping[str, Sequence]


def to_utf8(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, replacing null with empty bytes."""
    return coalesce(col(column).cast("binary"), lit(b""))


def document_key() -> list[Column]:
    """Build a non-null composite key that also distinguishes different texts with the same id."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(0))
    checksum = xxhash64(isnull("doc_id"), to_utf8("text"))
    return [
        column.alias(name) for column, name in zip((doc_id, checksum), DOCUMENT_KEY)
    ]


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return slices of consecutive texts totalling about `chunk_bytes`, never splitting a text."""
    return batch_slices(pc.binary_length(texts).to_numpy(), chunk_bytes)


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode UTF-8 bytes to strings, replacing invalid sequences with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting `values` into segments of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def map_text_batches(
    df: DataFrame,
    text_column: str,
    func: Callable[[list[str]], Columns],
    schema: StructType,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that `func` computes for each batch of texts, without a shuffle."""
    configure_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def compute_columns(texts: pa.Array) -> pa.Array:
        outputs = (
            func(decode_utf8(texts[chunk]))
            for chunk in iter_chunk_slices(texts, chunk_bytes)
        )
        batches = (
            pa.RecordBatch.from_pydict(output, arrow_schema) for output in outputs
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Wrap the UDF in a generator so that it runs once per row, even if a filter uses its results.
    results = inline(array(compute_columns(to_utf8(text_column))))
    return df.select(*map(_quoted_col, _passthrough_columns(df, schema.names)), results)


def flat_map_text_batches(
    df: DataFrame,
    func: Callable[[pa.Array], tuple[np.ndarray, Columns]],
    schema: StructType,
) -> DataFrame:
    """Expand each row into zero or more rows and drop the binary `text` column, without a shuffle.

    `func` takes a batch of texts and returns each output row's source index and the new columns.
    """
    configure_arrow_batch_size(df.sparkSession)
    output_schema = StructType([*df.drop("text").schema, *schema]).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def expand_batches(batches):
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                source_indices, new_columns = func(batch["text"][chunk])
                passthrough = batch[chunk].drop_columns("text").take(source_indices)
                columns = (
                    dict(zip(passthrough.column_names, passthrough.columns))
                    | new_columns
                )
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(expand_batches, output_schema)


def pack_columns(docs_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Pack all input columns into a `row` struct to avoid name collisions, and append `columns`."""
    return docs_df.select(
        struct(*map(_quoted_col, docs_df.columns)).alias("row"), *columns
    )


def unpack_columns(
    packed_df: DataFrame, docs_df: DataFrame, **results: Column
) -> DataFrame:
    """Restore the columns of `docs_df` packed by `pack_columns`, and append the result columns."""
    passthrough = (
        col("row")[name].alias(name)
        for name in _passthrough_columns(docs_df, list(results))
    )
    return packed_df.withColumns(results).select(*passthrough, *results)


def _passthrough_columns(df: DataFrame, result_names: Sequence[str]) -> list[str]:
    return [name for name in df.columns if name.lower() not in result_names]


def _quoted_col(name: str) -> Column:
    return col(f"`{name.replace('`', '``')}`")
