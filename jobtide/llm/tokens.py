"""Byte-level BPE token counting, with merges vectorized across each batch.

The distinct pre-tokens of a batch are stored as one ragged array of symbols. In each iteration,
every pre-token merges all occurrences of its lowest-ranked pair. A pre-token is finished when it
has no mergeable pairs left, and its remaining symbols are its tokens.
"""

import json
import re
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from jobtide.llm.arrays import (
    HashIndex,
    run_start_mask,
    mix64,
    segment_ids,
    start_offsets,
)
from jobtide.llm.frames import map_text_batches
from jobtide.schemas import LONG, build_schema

# Capped because the vocabulary is sent to every task.
MAX_VOCABULARY_BYTES = 64 << 20
# Use larger chunks than usual, since each distinct pre-token is merged once per chunk.
_CHUNK_BYTES = 1 << 20

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
# Suffixes that form a separate pre-token together with a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Settings that a tokenizer file must have, and settings that must be disabled.
_REQUIRED_SETTINGS = {
    "model": {"type": "BPE"},
    "pre_tokenizer": {"type": "ByteLevel", "use_regex": True},
}
_UNSUPPORTED_SETTINGS = (
    "normalizer add_prefix_space dropout continuing_subword_prefix end_of_word_suffix"
    " ignore_merges single_word lstrip rstrip"
).split()


def count_tokens(
    docs: DataFrame, vocabulary_path: str, text_column: str = "text"
) -> DataFrame:
    """Add `n_tokens`, matching the `tokenizers` library's count for this byte-level BPE file.

    No special tokens, truncation or padding are applied. A special token already in the text counts
    as one, and null or empty texts have zero tokens. All rows are preserved, including duplicates,
    as are all columns except an existing `n_tokens`. Empty input produces empty output. Executors
    do not need access to the file.
    """
    counter = TokenCounter(vocabulary_path)
    return map_text_batches(
        docs, text_column, counter, build_schema(n_tokens=LONG), _CHUNK_BYTES
    )


class TokenCounter:
    """Counts tokens with the merge ranks and pre-tokenization rules of a `tokenizers` JSON file."""

    def __init__(self, vocabulary_path: str):
        config = _read_vocabulary(Path(vocabulary_path))
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        merge_table = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
        ).reshape(-1, 3)
        self._ranks = HashIndex(_pair_keys(merge_table[:, 0], merge_table[:, 1]))
        self._merged = merge_table[:, 2].copy()
        self._byte_ids = np.array(
            [vocab[char] for char in _byte_characters()], np.int32
        )
        self._classes = _character_classes()
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )

    def __call__(self, texts: list[str]) -> dict[str, np.ndarray]:
        split_texts = [self._special.split(text) for text in texts]
        n_parts = np.array([len(parts) for parts in split_texts])
        pre_tokens, part_indices = self._pre_tokenize(
            [part for parts in split_texts for part in parts]
        )
        encoded = pre_tokens.dictionary_encode()
        token_counts = self._merge(encoded.dictionary.to_pylist())[
            encoded.indices.to_numpy()
        ]
        n_non_special = np.bincount(
            segment_ids(n_parts)[part_indices], token_counts, len(texts)
        ).astype(np.int64)
        return {"n_tokens": n_non_special + n_parts - 1}

    def _pre_tokenize(self, parts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens as bytes, and the index in `parts` that each came from.

        A pre-token is a contraction or a run of characters of the same class. The last whitespace
        character before non-whitespace is split from its run and, if it is a space, prepended to
        the next pre-token.
        """
        joined = "".join(parts)
        code_points = np.frombuffer(f"{joined}\0\0\0".encode("utf-32-le"), np.uint32)
        part_starts = start_offsets(np.array([len(part) for part in parts]))
        is_part_start = np.zeros(len(code_points), bool)
        is_part_start[part_starts] = is_part_start[len(joined)] = True
        classes = self._classes[code_points]
        is_boundary = run_start_mask(classes) | is_part_start

        is_whitespace = classes == _BLANK
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_part_start[1:]
        )
        is_boundary[last_whitespace] = True
        is_boundary[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = (
            False
        )

        apostrophes = np.flatnonzero(is_boundary & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, char in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + offset] == ord(char))
                    & ~is_part_start[matches + offset]
                ]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )

        data = joined.encode()
        is_lead_byte = np.frombuffer(data + b"\0", np.uint8) & 0xC0 != 0x80
        boundaries = np.flatnonzero(is_boundary[: len(joined) + 1])
        buffers = [
            None,
            pa.py_buffer(np.flatnonzero(is_lead_byte)[boundaries]),
            pa.py_buffer(data),
        ]
        counts_per_part = np.diff(
            np.searchsorted(boundaries, part_starts), append=len(boundaries) - 1
        )
        pre_tokens = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        return pre_tokens, segment_ids(counts_per_part)

    def _merge(self, pre_tokens: list[bytes]) -> np.ndarray:
        """Apply BPE merges until none remain and return the token count of each pre-token."""
        no_rank = self._ranks.absent
        sizes = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        symbols = self._byte_ids[np.frombuffer(b"".join(pre_tokens), np.uint8)]
        is_last = np.zeros(len(symbols), bool)
        is_last[np.cumsum(sizes) - 1] = True
        # Cache the merge rank of each adjacent pair. Only `stale` entries are looked up.
        ranks = np.empty(len(symbols), np.int32)
        stale = np.arange(len(symbols))
        active = np.arange(len(sizes))
        while active.size:
            ranks[stale] = no_rank
            stale = stale[~is_last[stale]]
            ranks[stale] = self._ranks.find(
                _pair_keys(symbols[stale], symbols[stale + 1])
            )

            lengths = sizes[active]
            min_ranks = np.minimum.reduceat(ranks, start_offsets(lengths))
            keep_mask = np.repeat(min_ranks != no_rank, lengths)
            matches = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[matches], is_last[matches] = (
                self._merged[ranks[matches]],
                is_last[matches + 1],
            )
            keep_mask[matches + 1] = False
            ranks[matches] = ranks[matches - 1] = -1

            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            is_last = is_last[keep_mask]
            stale = np.flatnonzero(ranks < 0)
            active = active[min_ranks != no_rank]
            sizes[active] = np.diff(np.flatnonzero(is_last), prepend=-1)
        return sizes


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64((left.astype(np.uint64) << 32) | right.astype(np.uint64))


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each overlapping run (as in "aaaa"), starting from the left."""
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(
        np.where(run_start_mask(positions - indices), indices, 0)
    )
    return positions[(indices - run_starts) & 1 == 0]


def _read_vocabulary(path: Path) -> dict:
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} has more than {MAX_VOCABULARY_BYTES} bytes")
    config = json.loads(path.read_text(encoding="utf-8"))
    sections = {name: config.get(name) or {} for name in _REQUIRED_SETTINGS}
    all_sections = (config, *sections.values(), *config.get("added_tokens", ()))
    if any(
        not required.items() <= sections[name].items()
        for name, required in _REQUIRED_SETTINGS.items()
    ):
        raise ValueError(f"{path} is not a byte-level BPE vocabulary")
    if unsupported := [
        name
        for name in _UNSUPPORTED_SETTINGS
        if any(section.get(name) for section in all_sections)
    ]:
        raise ValueError(
            f"{path} has settings that are not supported: {', '.join(unsupported)}"
        )
    return config


def _byte_characters() -> list[str]:
    """Return the byte-to-Unicode map: visible bytes map to themselves, others to U+0100 onwards."""
    invisible_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + invisible_bytes.index(byte) if byte in invisible_bytes else byte)
        for byte in range(256)
    ]


def _character_classes() -> np.ndarray:
    """Classify every code point using the Unicode version that `tokenizers` was built with."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    all_chars = code_points.tobytes().decode("utf-32-le", errors="replace")
    classes = np.full(len(code_points), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_BLANK, r"\s+"),
    ):
        matches = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(
            all_chars
        )
        for _, (start, end) in matches:
            classes[start:end] = char_class
    return classes
