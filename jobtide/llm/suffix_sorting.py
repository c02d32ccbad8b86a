"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across buckets.

Multikey quicksort orders suffixes by their first few bytes. Suffixes that remain tied share a long
prefix, which quicksort would scan repeatedly, so they are sorted with blind tries instead. Each
step processes all groups at once to keep the loops inside NumPy.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from jobtide.llm.arrays import run_start_mask, segment_ids, concat_ranges, start_offsets

WORD_BYTES = 8
SHALLOW_BYTES = 32

_COMPARISON_BATCH_SIZE = 1 << 12


def machine_words(data: np.ndarray) -> np.ndarray:
    """View the eight bytes at each offset as a big-endian uint64, which preserves sort order."""
    return np.ndarray(max(len(data) - WORD_BYTES + 1, 0), ">u8", data, strides=(1,))


def sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, bucket_sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes in each bucket by their first `depth` bytes.

    `suffixes` holds offsets into `data`, grouped by bucket. Every suffix must be at least `depth`
    bytes long. Returns the suffix array and a mask of the entries whose first `depth` bytes equal
    those of the previous entry in the same bucket.
    """
    rng = np.random.default_rng(0)
    shallow_depth = min(SHALLOW_BYTES, depth - depth % WORD_BYTES)
    suffixes, is_tied = suffixes.copy(), np.zeros(len(suffixes), bool)
    starts, sizes = _multikey_quicksort(
        data, suffixes, bucket_sizes, shallow_depth, rng
    )
    if sizes.size:
        tied_indices = concat_ranges(starts, sizes)
        ranks = _BlindTries(data, suffixes[tied_indices], sizes, depth, rng).ranks()
        order = np.argsort(ranks, kind="stable")
        suffixes[tied_indices] = suffixes[tied_indices[order]]
        is_tied[tied_indices] = ~run_start_mask(ranks[order])
    return suffixes, is_tied


def _multikey_quicksort(
    data: np.ndarray,
    suffixes: np.ndarray,
    sizes: np.ndarray,
    max_depth: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort in place by the first `max_depth` bytes. Return the starts and sizes of tied groups."""
    words = machine_words(data)
    starts = start_offsets(sizes)
    depths = np.zeros_like(sizes)
    tied_sizes = np.zeros(len(suffixes), np.int64)
    while True:
        needs_deep_sort = (sizes > 1) & (depths == max_depth)
        tied_sizes[starts[needs_deep_sort]] = sizes[needs_deep_sort]
        unsorted = np.flatnonzero((sizes > 1) & (depths < max_depth))
        if not unsorted.size:
            return np.flatnonzero(tied_sizes), tied_sizes[tied_sizes > 0]
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]

        active_suffixes, group_offsets = suffixes[
            concat_ranges(starts, sizes)
        ], start_offsets(sizes)
        keys = words[active_suffixes + np.repeat(depths, sizes)].astype(np.uint64)
        pivots = np.repeat(keys[group_offsets + rng.integers(sizes)], sizes)
        masks = keys < pivots, keys == pivots, keys > pivots
        n_less, n_equal, n_greater = (
            np.add.reduceat(mask, group_offsets, dtype=np.int64) for mask in masks
        )

        starts = np.concatenate([starts, starts + n_less, starts + n_less + n_equal])
        sizes = np.concatenate([n_less, n_equal, n_greater])
        depths = np.concatenate([depths, depths + WORD_BYTES, depths])
        suffixes[concat_ranges(starts, sizes)] = np.concatenate(
            [active_suffixes.compress(mask) for mask in masks]
        )


class _BlindTries:
    """One binary Patricia trie per group of suffixes.

    A branch node stores only the position of the first bit at which its subtrees differ. A suffix
    descends to a leaf by testing only those bits, and a single comparison with that leaf gives its
    insertion point. With n suffixes, node i is the leaf for suffix i and node n + i is the branch
    created by inserting it. `links` holds two child pointers per branch, followed by one root
    pointer per group.
    """

    def __init__(
        self,
        data: np.ndarray,
        suffixes: np.ndarray,
        sizes: np.ndarray,
        depth: int,
        rng: np.random.Generator,
    ):
        self.n = len(suffixes)
        self.data = data
        self.suffixes = suffixes
        self.end = 8 * depth
        self.prefixes = sliding_window_view(data, depth)
        self.heads = start_offsets(sizes)
        self.root_links = 2 * self.n + segment_ids(sizes)
        self.links = np.concatenate([np.zeros(2 * self.n, np.int64), self.heads])
        self.bits = np.full(2 * self.n, self.end)
        self.leaves = np.arange(self.n)
        pending = rng.permutation(np.delete(self.leaves, self.heads))
        while pending.size:
            pending = self._insert(pending)

    def ranks(self) -> np.ndarray:
        """Return each suffix's sort rank, ordered by group and then by leaf from left to right."""
        roots = self.links[2 * self.n :]
        levels, nodes = [], roots
        while (branches := nodes[nodes >= self.n]).size:
            left = self.links[2 * (branches - self.n)]
            right = self.links[2 * (branches - self.n) + 1]
            levels.append((branches, left, right))
            nodes = np.concatenate([left, right])
        leaf_counts = np.ones(2 * self.n, np.int64)
        ranks = np.zeros(2 * self.n, np.int64)
        for branches, left, right in reversed(levels):
            leaf_counts[branches] = leaf_counts[left] + leaf_counts[right]
        ranks[roots] = self.heads
        for branches, left, right in levels:
            ranks[left], ranks[right] = (
                ranks[branches],
                ranks[branches] + leaf_counts[left],
            )
        return ranks[self.leaves]

    def _insert(self, pending: np.ndarray) -> np.ndarray:
        """Insert at most one suffix per link and return the suffixes that are still pending."""
        nearest_leaves = self.links[
            self._descend(pending, np.full(len(pending), self.end))
        ]
        diff_bits = self._first_difference(pending, nearest_leaves)
        is_duplicate = diff_bits == self.end
        self.leaves[pending[is_duplicate]] = nearest_leaves[is_duplicate]
        pending = pending[~is_duplicate]
        diff_bits = diff_bits[~is_duplicate]

        links, selected = np.unique(
            self._descend(pending, diff_bits), return_index=True
        )
        new_leaves = pending[selected]
        diff_bits = diff_bits[selected]
        sides = self._bit(new_leaves, diff_bits)
        self.bits[self.n + new_leaves] = diff_bits
        self.links[2 * new_leaves + sides] = new_leaves
        self.links[2 * new_leaves + 1 - sides] = self.links[links]
        self.links[links] = self.n + new_leaves
        return np.delete(pending, selected)

    def _descend(self, suffix_ids: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Return the link each suffix reaches by following branches below its bit limit."""
        links = self.root_links[suffix_ids]
        active = np.arange(len(suffix_ids))
        while active.size:
            nodes = self.links[links[active]]
            can_descend = self.bits[nodes] < bit_limits[active]
            active = active[can_descend]
            branches = nodes[can_descend]
            links[active] = 2 * (branches - self.n) + self._bit(
                suffix_ids[active], self.bits[branches]
            )
        return links

    def _bit(self, suffix_ids: np.ndarray, bit_positions: np.ndarray) -> np.ndarray:
        return (
            self.data[self.suffixes[suffix_ids] + (bit_positions >> 3)]
            >> (7 - (bit_positions & 7))
        ) & 1

    def _first_difference(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> np.ndarray:
        """Return the first differing bit position for each suffix pair, or `end` if they match."""
        diff_bits = np.empty(len(left_ids), np.int64)
        for start in range(0, len(left_ids), _COMPARISON_BATCH_SIZE):
            batch = slice(start, start + _COMPARISON_BATCH_SIZE)
            left = self.suffixes[left_ids[batch]]
            right = self.suffixes[right_ids[batch]]
            offsets = (self.prefixes[left] != self.prefixes[right]).argmax(axis=1)
            xor_bytes = self.data[left + offsets] ^ self.data[right + offsets]
            bit_lengths = np.frexp(xor_bytes.astype(np.float32))[1]
            diff_bits[batch] = np.where(
                xor_bytes, 8 * offsets + 8 - bit_lengths, self.end
            )
        return diff_bits
