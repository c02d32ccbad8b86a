"""Vectorized NumPy utilities for processing batches of text within a task."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_HASH_BATCH_SIZE = 1 << 15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + _INCREMENT
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each running hash with one value. The result is order-sensitive."""
    return hashes * _INCREMENT + values


def safe_ratio(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    """Divide counts element-wise, treating a zero denominator as one."""
    return numerators / np.maximum(denominators, 1)


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment in a concatenated array."""
    return np.cumsum(lengths) - lengths


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a concatenated array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def batch_slices(lengths: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split sequences into consecutive batches whose lengths sum to about `target_size`."""
    starts = np.flatnonzero(
        run_start_mask(start_offsets(lengths) // target_size)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(lengths)]))


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the maximal runs of equal nonzero values."""
    boundaries = np.append(np.flatnonzero(run_start_mask(values)), len(values))
    nonzero_runs = np.flatnonzero(values[boundaries[:-1]])
    return boundaries[nonzero_runs], boundaries[nonzero_runs + 1]


def hash_spans(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each span of code points. Spans must be non-empty."""
    sums = np.empty(len(starts), np.uint64)
    for batch in batch_slices(ends - starts, _HASH_BATCH_SIZE):
        lengths = ends[batch] - starts[batch]
        offsets = concat_ranges(np.zeros_like(lengths), lengths)
        packed = (offsets << 32) | code_points[
            np.repeat(starts[batch], lengths) + offsets
        ]
        sums[batch] = np.add.reduceat(
            mix64(packed.view(np.uint64)), start_offsets(lengths)
        )
    return mix64(sums)


def hash_windows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of the window of `width` values at each start offset."""
    hashes = np.full(len(starts), width, np.uint64)
    for offset in range(width):
        hashes = combine_hashes(hashes, values[offset:][starts])
    return mix64(hashes)


@dataclass(frozen=True)
class Spans:
    """Ordered spans of a `TextBatch`, such as words. `owners` holds each span's text index."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    per_text: np.ndarray

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` consecutive spans within one text."""
        return concat_ranges(
            start_offsets(self.per_text), np.maximum(self.per_text - width + 1, 0)
        )

    def count(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected spans per text. `selection` is a boolean mask or an index array."""
        return np.bincount(self.owners[selection], minlength=len(self.per_text))

    def hashes(self, code_points: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the code points in each span."""
        return hash_spans(code_points, self.starts, self.ends)


class TextBatch:
    """Texts concatenated into one array of code points, each terminated by a newline."""

    def __init__(self, texts: Sequence[str]):
        self.points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.starts = start_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        self._indices = self.points.astype(np.intp)
        self._alphabet = np.flatnonzero(np.bincount(self._indices))

    def each(self, func: Callable[[str], int], dtype: type = bool) -> np.ndarray:
        """Map `func` over all characters, calling it once per distinct character."""
        lookup = np.zeros(self._alphabet.max(initial=0) + 1, dtype)
        lookup[self._alphabet] = [
            func(chr(code_point)) for code_point in self._alphabet
        ]
        return lookup[self._indices]

    def lowered(self) -> np.ndarray:
        """Return the lowercased code points, preserving length and offsets."""
        return self.each(lambda char: ord(char.lower()[0]), np.uint32)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by `mask` in each text."""
        return np.add.reduceat(mask, self.starts, dtype=np.int64)

    def spans(self, char_classes: np.ndarray) -> Spans:
        """Return the maximal runs of characters of the same class.

        Class zero marks delimiters and must include the newline.
        """
        starts, ends = runs(char_classes)
        per_text = np.diff(np.searchsorted(starts, self.starts), append=len(starts))
        return Spans(starts, ends, segment_ids(per_text), per_text)

    def words(self) -> Spans:
        """Split the texts into word spans on ASCII whitespace."""
        return self.spans(self.each(lambda char: char not in " \t\n\v\f\r"))


def hash_words(words: Sequence[str]) -> np.ndarray:
    """Hash words the same way as the word spans of a text."""
    batch = TextBatch(words)
    return batch.words().hashes(batch.points)


class HashIndex:
    """Constant-time index of unique, uniformly distributed 64-bit keys, bucketed by prefix."""

    def __init__(self, keys: np.ndarray):
        order = np.argsort(keys)
        prefix_bits = max(len(keys).bit_length(), 12)
        self.absent = len(keys)
        self._shift = 64 - prefix_bits
        self._keys = np.append(keys[order], ~np.uint64(0))
        self._places = np.append(order, self.absent).astype(np.int32)
        bucket_bounds = np.arange(1 << prefix_bits, dtype=np.uint64) << self._shift
        self._firsts = np.searchsorted(self._keys, bucket_bounds).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's index in the keys, or `absent` (the key count) if not found."""
        probes = self._firsts[(hashes >> self._shift).view(np.int64)].astype(np.intp)
        pending = np.flatnonzero(self._keys[probes] < hashes)
        while pending.size:
            probes[pending] += 1
            pending = pending[self._keys[probes[pending]] < hashes[pending]]
        return np.where(self._keys[probes] == hashes, self._places[probes], self.absent)


class WordListIndex:
    """Maps each word to the word list that contains it. The lists must be disjoint."""

    def __init__(self, lists: dict[int, Sequence[str]]):
        self._index = HashIndex(
            hash_words([word for words in lists.values() for word in words])
        )
        self._keys = np.repeat([*lists, 0], [*map(len, lists.values()), 1]).astype(
            np.int8
        )

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the key of the list containing each hashed word, or zero if not found."""
        return self._keys[self._index.find(hashes)]
