"""Text normalization into templates, with typed placeholders for numbers, names and units."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql.types import ArrayType, BooleanType, ByteType

from jobtide.llm.arrays import (
    Spans,
    TextBatch,
    WordListIndex,
    combine_hashes,
    hash_windows,
    mix64,
    concat_ranges,
)
from jobtide.llm.frames import decode_utf8, to_list_array
from jobtide.schemas import INT, LONG, build_schema

# Token types. Those after WORD become placeholders in a template.
CHARACTER, WORD, NUMBER, UNIT, NAME = range(-1, 4)

# Unicode character name prefixes of scripts written without spaces between words.
UNSPACED_SCRIPTS = (
    *(
        "CJK",
        "IDEOGRAPHIC",
        "HIRAGANA",
        "KATAKANA",
        "HALFWIDTH KATAKANA",
        "BOPOMOFO",
        "YI ",
    ),
    *("THAI", "LAO", "KHMER", "MYANMAR", "TAI ", "NEW TAI LUE", "JAVANESE", "BALINESE"),
)

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Treated as units only directly after a number. COUNTABLE_UNITS also match with a plural "s".
UNIT_WORDS = """
    mm cm m km inch inches foot feet ft mg g kg oz lb lbs ml l mph kph kb mb gb percent
    usd eur gbp pence yen
""".split()
COUNTABLE_UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre
    gram kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint gallon
    second minute hour day week month year degree cent dollar euro rupee
""".split()
# Pronouns vary with the name they refer to, so they are all normalized to the same token.
PRONOUNS = "he she him her his hers himself herself".split()
# Frequently capitalized words that must not be classified as names.
SENTENCE_STARTERS = """
    a after all an and at before but each every for how if in it on that the then there these they
    this we what when where which who why you
""".split()

WINDOWS_SCHEMA = build_schema(
    window=LONG,
    literal=BooleanType(),
    position=INT,
    n_tokens=INT,
    n_words=INT,
    start=INT,
    end=INT,
    values=ArrayType(LONG),
    types=ArrayType(ByteType()),
)

_PRONOUN, _OPENER = 4, 5
_LETTER, _UNSPACED, _UNSPACED_ODD, _DIGIT, _SIGN, _SEPARATOR = range(1, 7)


class WindowHasher:
    """Computes literal and template hashes for each sliding window of tokens.

    Case and punctuation are ignored, except that names are detected by capitalization. The literal
    hash matches copies that have lost their capitalization. In scripts without spaces, each
    character is a token.
    """

    def __init__(self):
        units = [
            *UNIT_WORDS,
            *COUNTABLE_UNITS,
            *(f"{unit}s" for unit in COUNTABLE_UNITS),
        ]
        self._lists = WordListIndex(
            {
                NUMBER: NUMBER_WORDS,
                UNIT: units,
                _PRONOUN: PRONOUNS,
                _OPENER: SENTENCE_STARTERS,
            }
        )

    def read(
        self,
        texts: pa.Array,
        widths: Sequence[int],
        wanted: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> tuple[np.ndarray, dict]:
        """Return each window's text index and its `WINDOWS_SCHEMA` columns.

        If given, `wanted` takes an array of window hashes and returns the indices to keep.
        """
        batch = TextBatch(decode_utf8(texts))
        tokens, token_hashes, types, template_hashes = self._tokenize(batch)
        is_word = types <= WORD
        results = []
        for width in widths:
            window_starts = tokens.windows(width)
            variants = [
                (True, window_starts, hash_windows(token_hashes, window_starts, width))
            ]
            variants += [
                (False, *group)
                for group in _hash_template_windows(
                    tokens, template_hashes, is_word, width
                )
            ]
            for is_literal, starts, hashes in variants:
                selected = wanted(hashes) if wanted else np.arange(len(starts))
                metadata = np.full(len(selected), width), np.full(
                    len(selected), is_literal
                )
                results.append((starts[selected], hashes[selected], *metadata))

        window_starts, hashes, lengths, is_literal = map(np.concatenate, zip(*results))
        text_indices = tokens.owners[window_starts]
        token_indices = concat_ranges(window_starts, lengths)
        return text_indices, {
            "window": hashes.view(np.int64),
            "literal": is_literal,
            "position": window_starts - np.searchsorted(tokens.owners, text_indices),
            "n_tokens": tokens.per_text[text_indices],
            "n_words": tokens.count(is_word)[text_indices],
            "start": tokens.starts[window_starts] - batch.starts[text_indices],
            "end": tokens.ends[window_starts + lengths - 1]
            - batch.starts[text_indices],
            "values": to_list_array(
                token_hashes[token_indices].view(np.int64), lengths
            ),
            "types": to_list_array(types[token_indices], lengths),
        }

    def _tokenize(
        self, batch: TextBatch
    ) -> tuple[Spans, np.ndarray, np.ndarray, np.ndarray]:
        """Return the token spans with their lowercase hashes, types and template hashes."""
        classes = batch.each(_character_class, np.int8)
        symbol_indices = np.flatnonzero(classes >= _SIGN)
        digit_before = classes[symbol_indices - 1] == _DIGIT
        digit_after = classes[symbol_indices + 1] == _DIGIT
        # "$5" and "5%" have a unit, and "1,250.5" is one number. Elsewhere these are punctuation.
        is_sign = classes[symbol_indices] == _SIGN
        classes[symbol_indices] = np.where(
            is_sign,
            _SIGN * (digit_before | digit_after),
            _DIGIT * (digit_before & digit_after),
        )
        # Alternate the class of adjacent unspaced characters so each becomes its own token.
        odd_index_classes = classes[1::2]
        odd_index_classes[odd_index_classes == _UNSPACED] = _UNSPACED_ODD

        tokens = batch.spans(classes)
        lowered = batch.lowered()
        token_hashes = tokens.hashes(lowered)
        first_classes = classes[tokens.starts]
        word_list_ids = self._lists.find(token_hashes)
        is_upper = lowered != batch.points
        is_number = (first_classes == _DIGIT) | (word_list_ids == NUMBER)
        after_number = np.append(False, is_number[:-1] & (np.diff(tokens.owners) == 0))
        is_unit = (first_classes == _SIGN) | ((word_list_ids == UNIT) & after_number)
        is_name = (
            is_upper[tokens.starts] & ~is_upper[tokens.ends - 1] & (word_list_ids == 0)
        )
        types = np.select(
            [is_number, is_unit, is_name], [NUMBER, UNIT, NAME], WORD
        ).astype(np.int8)

        placeholders = np.where(word_list_ids == _PRONOUN, word_list_ids, types).astype(
            np.uint64
        )
        types[(first_classes == _UNSPACED) | (first_classes == _UNSPACED_ODD)] = (
            CHARACTER
        )
        return (
            tokens,
            token_hashes,
            types,
            mix64(np.where(placeholders, placeholders, token_hashes)),
        )


def _hash_template_windows(
    tokens: Spans, template_hashes: np.ndarray, is_word: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start token indices and hashes of the template windows, in groups.

    A placeholder-only window would match any numeric table at every offset, so it is hashed with
    the nearest word and the distance to it, once for each side that has a word in the same text.
    """
    window_starts = tokens.windows(width)
    word_indices = np.flatnonzero(is_word)
    hashes = hash_windows(template_hashes, window_starts, width)
    words_before = np.append(0, np.cumsum(is_word))
    has_word = words_before[window_starts + width] > words_before[window_starts]
    yield window_starts[has_word], hashes[has_word]

    window_starts = window_starts[~has_word]
    hashes = hashes[~has_word]
    for nearest in (words_before[window_starts] - 1, words_before[window_starts]):
        valid = np.flatnonzero((nearest >= 0) & (nearest < len(word_indices)))
        valid = valid[
            tokens.owners[word_indices[nearest[valid]]]
            == tokens.owners[window_starts[valid]]
        ]
        starts = window_starts[valid]
        context = word_indices[nearest[valid]]
        yield starts, mix64(
            combine_hashes(
                combine_hashes(hashes[valid], template_hashes[context]),
                (context - starts).view(np.uint64),
            )
        )


def _character_class(char: str) -> int:
    category = unicodedata.category(char)
    if category[0] in "LM":
        return (
            _UNSPACED
            if unicodedata.name(char, "").startswith(UNSPACED_SCRIPTS)
            else _LETTER
        )
    if category[0] == "N":
        return _DIGIT
    if category == "Sc" or char in "%°":
        return _SIGN
    return _SEPARATOR if char in ".,:/" else 0
