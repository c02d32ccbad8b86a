"""Exact substring deduplication using a bucketed suffix array.

A *window* is the first `min_bytes` bytes of a suffix, and its *anchor* is its minimizer: the
substring with the lowest hash. Equal windows have equal anchors, so suffixes are bucketed by anchor
and each bucket is sorted independently. Adjacent windows usually share an anchor and are shuffled
together as one *piece* of text. A piece whose anchor occurs only once in the corpus cannot contain
a duplicate, so its bytes are never sent to a bucket.

Oversized buckets are split by salting. Each sub-bucket reports its own duplicates and forwards one
copy of each window to the next pass, which uses longer anchors to produce smaller buckets.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from jobtide.llm.arrays import (
    run_start_mask,
    mix64,
    segment_ids,
    concat_ranges,
    runs,
    start_offsets,
)
from jobtide.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    flat_map_text_batches,
    pack_columns,
    unpack_columns,
    to_utf8,
)
from jobtide.llm.suffix_sorting import WORD_BYTES, machine_words, sort_suffixes
from jobtide.schemas import INT, LONG, build_schema
from jobtide.sources.scratch import Workspace, materialize

# A fragment starts at byte `origin` of a document. It is an initial chunk or a forwarded range.
_FRAGMENT_KEY = ("doc", "fragment")
_PIECES_SCHEMA = build_schema(anchor=LONG, occurrences=INT, offset=INT, size=INT)
_RANGES_SCHEMA = "doc long, checksum long, start long, end long, text binary"

_WINDOWS_PER_FRAGMENT = 1 << 18
_WINDOWS_PER_PIECE = 1 << 12
_BYTES_PER_SORT = 1 << 21


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 200, bucket_bytes: int = 1 << 16
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that occurs more than once.

    Texts are compared as UTF-8. Occurrences may overlap or be in the same document, but never span
    documents. All occurrences are removed, so exact copies and duplicate rows lose their entire
    text. Nothing is removed from null texts or texts shorter than `min_bytes`.

    Adds `removed`, the maximal byte ranges (`start`, `end`) removed, and `kept`, the remaining
    bytes. `kept` is binary because a range may split a multi-byte character. `bucket_bytes` limits
    the size of a sort bucket and does not affect the result.

    Long texts are not truncated. All rows are preserved regardless of id, as are all columns except
    an existing `removed` or `kept`. Empty input produces empty output.
    """
    if min_bytes < WORD_BYTES or bucket_bytes < 2 * min_bytes:
        raise ValueError(f"Need {WORD_BYTES} <= min_bytes <= bucket_bytes / 2")
    fragments = _split_into_fragments(docs, min_bytes)
    with Workspace(docs.sparkSession) as workspace:
        duplicate_ranges = []
        for anchor_bytes in chain(
            [min_bytes // 3, min_bytes * 11 // 12], repeat(min_bytes)
        ):
            pieces = _partition_pieces(
                workspace,
                fragments,
                min_bytes,
                max(anchor_bytes, WORD_BYTES),
                bucket_bytes,
            )
            ranges = workspace.store(
                pieces.mapInArrow(
                    partial(_sort_partition, window=min_bytes), _RANGES_SCHEMA
                )
            )
            duplicate_ranges.append(ranges.where(isnull("text")))
            fragments = ranges.where(isnotnull("text")).select(
                *DOCUMENT_KEY, col("start").alias("origin"), "text"
            )
            if fragments.isEmpty():
                break
        merged_ranges = materialize(
            _merge_ranges(reduce(DataFrame.union, duplicate_ranges))
        )

    joined = pack_columns(docs, *document_key()).join(
        merged_ranges, list(DOCUMENT_KEY), "left"
    )
    removed = coalesce("removed", array())
    return unpack_columns(
        joined,
        docs,
        removed=removed,
        kept=_remove_byte_ranges(to_utf8("row.text"), removed),
    )


def _split_into_fragments(docs: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping, bounded-size fragments, with each window in exactly one."""
    last_window_start = length("text").cast("long") - window
    fragment_starts = sequence(lit(0), last_window_start, lit(_WINDOWS_PER_FRAGMENT))
    fragment_text = substring(
        "text", col("origin") + 1, _WINDOWS_PER_FRAGMENT + window - 1
    )
    return (
        docs.select(*document_key(), to_utf8("text").alias("text"))
        .withColumn("origin", explode(when(last_window_start >= 0, fragment_starts)))
        .withColumn("text", fragment_text)
    )


def _partition_pieces(
    workspace: Workspace,
    fragments: DataFrame,
    window: int,
    anchor_bytes: int,
    bucket_bytes: int,
) -> DataFrame:
    """Return pieces with repeated anchors and their bytes, partitioned and sorted by `bucket`."""
    locate_pieces = partial(_locate_pieces, window=window, anchor_bytes=anchor_bytes)
    fragments = fragments.withColumn("fragment", xxhash64("checksum", "origin"))
    locations = workspace.store(
        flat_map_text_batches(
            fragments.select(*_FRAGMENT_KEY, "text"), locate_pieces, _PIECES_SCHEMA
        )
    )
    repeated_anchors = workspace.store(
        locations.groupBy("anchor")
        .agg(
            F.sum("occurrences").alias("n"),
            ceil(F.sum("size") / bucket_bytes).alias("parts"),
        )
        .where("n > 1")
        .drop("n")
    )
    salt = pmod(xxhash64(*_FRAGMENT_KEY, "offset"), col("parts"))
    piece_spec = struct(
        xxhash64("anchor", salt).alias("bucket"),
        (col("parts") > 1).alias("partial"),
        "offset",
        "size",
    )
    piece_specs = workspace.store(
        locations.join(repeated_anchors, "anchor")
        .groupBy(*_FRAGMENT_KEY)
        .agg(collect_set(piece_spec).alias("orders"))
    )
    workspace.free(locations, repeated_anchors)

    # Deduplicate identical rows so that each fragment is sliced only once.
    content_aggs = (
        any_value(name).alias(name) for name in ("checksum", "origin", "text")
    )
    distinct_fragments = fragments.groupBy(*_FRAGMENT_KEY).agg(
        *content_aggs, count("*").alias("copies")
    )
    return (
        distinct_fragments.join(piece_specs, list(_FRAGMENT_KEY))
        .select("*", inline("orders"))
        .select(
            "bucket",
            "partial",
            *DOCUMENT_KEY,
            "copies",
            (col("origin") + col("offset")).alias("start"),
            substring("text", col("offset") + 1, col("size")).alias("text"),
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket", "text")
    )


def _concat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and the byte length of each."""
    data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
    return data, pc.binary_length(texts).to_numpy().astype(np.int64)


def _locate_pieces(
    texts: pa.Array, window: int, anchor_bytes: int
) -> tuple[np.ndarray, dict]:
    """Group each text's windows into pieces: runs of consecutive windows with equal anchors."""
    data, sizes = _concat_bytes(texts)
    words = machine_words(data).astype(np.uint64)
    text_starts = start_offsets(sizes)
    window_counts = np.maximum(sizes - window + 1, 0)
    window_starts = concat_ranges(text_starts, window_counts)
    anchor_positions = _minimizer_positions(mix64(words), window - anchor_bytes + 1)[
        window_starts
    ]

    # Cap the piece size, since text that repeats with a short period has one anchor throughout.
    force_split = (window_starts - np.repeat(text_starts, window_counts)) & (
        _WINDOWS_PER_PIECE - 1
    ) == 0
    run_starts = np.flatnonzero(force_split | run_start_mask(anchor_positions))
    anchor_hashes = np.zeros(len(run_starts), np.uint64)
    for offset in (
        *range(0, anchor_bytes - WORD_BYTES, WORD_BYTES),
        anchor_bytes - WORD_BYTES,
    ):
        anchor_hashes = mix64(
            anchor_hashes ^ words[anchor_positions[run_starts] + offset]
        )

    first_runs = np.flatnonzero(force_split[run_starts] | run_start_mask(anchor_hashes))
    piece_starts = window_starts[run_starts[first_runs]]
    text_indices = np.searchsorted(text_starts, piece_starts, "right") - 1
    return text_indices, {
        "anchor": anchor_hashes[first_runs].view(np.int64),
        "occurrences": np.diff(first_runs, append=len(run_starts)),
        "offset": piece_starts - text_starts[text_indices],
        "size": np.diff(run_starts[first_runs], append=len(window_starts)) + window - 1,
    }


def _minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of `width` hashes, by their upper 32 bits."""
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _sort_partition(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Suffix-sort a partition's pieces in chunks, never splitting a bucket across chunks."""
    pending = []
    for batch in batches:
        pieces = pa.concat_batches([*pending, batch])
        bucket_starts = np.flatnonzero(run_start_mask(pieces["bucket"].to_numpy()))
        byte_offsets = start_offsets(pc.binary_length(pieces["text"]).to_numpy())[
            bucket_starts
        ]
        chunk_starts = bucket_starts[run_start_mask(byte_offsets // _BYTES_PER_SORT)]
        for start, end in zip(chunk_starts, chunk_starts[1:]):
            yield from _sort_buckets(pieces[start:end], window)
        pending = [pieces[chunk_starts[-1] :]]
    for pieces in pending:
        yield from _sort_buckets(pieces, window)


def _sort_buckets(pieces: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate ranges in complete buckets, then the ranges to forward, with `text`."""
    texts = pieces["text"]
    buckets = pieces["bucket"].to_numpy()
    is_first_copy = run_start_mask(buckets)
    is_first_copy[1:] |= np.asarray(pc.not_equal(texts[1:], texts[:-1]))
    distinct_indices = np.flatnonzero(is_first_copy)
    data, sizes = _concat_bytes(texts.take(distinct_indices))
    piece_starts = start_offsets(sizes)
    window_counts = sizes - window + 1

    bucket_sizes = np.add.reduceat(
        window_counts, np.flatnonzero(run_start_mask(buckets[distinct_indices]))
    )
    suffixes, is_tied = sort_suffixes(
        data, concat_ranges(piece_starts, window_counts), bucket_sizes, window
    )
    piece_ids = segment_ids(sizes)

    def build_ranges(
        selected: np.ndarray, rows_per_piece: np.ndarray, with_text: bool
    ) -> pa.RecordBatch:
        """Map runs of selected suffixes to ranges in a piece's first `rows_per_piece` copies."""
        mask = np.zeros(len(data), bool)
        mask[suffixes[selected]] = True
        starts, ends = runs(mask)
        n_rows = rows_per_piece[piece_ids[starts]]
        rows = pieces.select([*DOCUMENT_KEY, "start"]).take(
            concat_ranges(distinct_indices[piece_ids[starts]], n_rows)
        )
        starts, ends = np.repeat(starts, n_rows), np.repeat(ends + window - 1, n_rows)
        shift = rows["start"].to_numpy() - piece_starts[piece_ids[starts]]
        if with_text:
            text = pa.array(
                [data[start:end].tobytes() for start, end in zip(starts, ends)],
                pa.binary(),
            )
        else:
            text = pa.nulls(len(rows), pa.binary())
        keys = {name: rows[name] for name in DOCUMENT_KEY}
        return pa.record_batch(
            keys | {"start": starts + shift, "end": ends + shift, "text": text}
        )

    # Identical pieces are sorted only once, so each suffix array entry represents all their copies.
    has_copies = np.add.reduceat(pieces["copies"].to_numpy(), distinct_indices) > 1
    is_duplicate = is_tied | np.roll(is_tied, -1) | has_copies[piece_ids[suffixes]]
    yield build_ranges(
        is_duplicate, np.diff(distinct_indices, append=len(pieces)), with_text=False
    )
    is_partial = np.asarray(pieces["partial"])[distinct_indices]
    yield build_ranges(
        ~is_tied & is_partial[piece_ids[suffixes]],
        np.ones_like(distinct_indices),
        with_text=True,
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges into a sorted `removed` array."""
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("gap", col("start") > prev_max_end)
        .withColumn("run", count_if("gap").over(window_spec))
        .groupBy(*DOCUMENT_KEY, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("removed"))
    )


def _remove_byte_ranges(data: Column, ranges: Column) -> Column:
    """Return `data` with the given byte ranges removed. The ranges must be sorted."""

    def concat_remaining(text_bytes: Column) -> Column:
        starts = array_prepend(ranges["end"], lit(0).cast("long"))
        ends = array_append(ranges["start"], length(text_bytes).cast("long"))
        parts = zip_with(
            starts,
            ends,
            lambda start, end: substring(text_bytes, start + 1, end - start),
        )
        return array_join(parts.cast("array<string>"), "").cast("binary")

    # Bind `data` to a lambda argument so it is evaluated once rather than once per range.
    return transform(array(data), concat_remaining)[0]
