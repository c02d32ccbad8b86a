"""Unicode-aware text expressions."""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_intersect,
    btrim,
    coalesce,
    col,
    concat_ws,
    contains,
    create_map,
    flatten,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    transform,
    when,
)

ColumnOrName = Column | str

# Unicode whitespace plus U+001C to U+001F. The highest code point is U+3000.
WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())
# The same characters, for use in a Java regex character class.
SPACE_CHARS = r"\t-\r\x1c-\x20\x85\p{Z}"
# Java lookbehind uses whole code points only if the pattern contains one above U+FFFF, hence the 𝐀.
WORD_CHAR = r"[\p{L}\p{N}_𝐀]"
_CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
_ASCII_TITLE_CASE = r"^(?:[A-Z][a-z]*+(?![A-Z])|[ -@]++)*+\z"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(or_, list(conditions) or [lit(False)])


def contains_any(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the literal substrings."""
    return any_of(contains(text, lit(substring)) for substring in substrings)


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether a Java regex matches anywhere in the text."""
    return regexp_like(text, lit(pattern))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's `trim` removes only spaces."""
    return btrim(text, lit(WHITESPACE))


def title_case(text: ColumnOrName) -> Column:
    """Capitalise each run of cased letters: "d'arc BI/etl 3rd" gives "D'Arc Bi/Etl 3Rd".

    `initcap` starts a word only after a space, so a marker that ends in one goes before each run.
    Being a word itself, the marker cannot be confused with the text when it is taken out again.
    Most names arrive in title case and skip all that.
    """
    capitalised = initcap(regexp_replace(text, f"{_CASED}+", " X $0"))
    without_markers = replace(capitalised, lit(" X "))
    return when(matches(text, _ASCII_TITLE_CASE), as_column(text)).otherwise(
        without_markers
    )


def words(text: ColumnOrName) -> Column:
    """Split text into lowercase tokens of letters, digits and underscores."""
    return regexp_extract_all(lower(text), lit(f"{WORD_CHAR}+"), 0)


def extract_whole_phrases(text: ColumnOrName, phrases: Sequence[str]) -> Column:
    """Return case-insensitive, whole-word phrase matches, lowercased and in `phrases` order.

    A match must not be directly preceded or followed by a letter, digit or underscore. Phrases
    are matched literally and may overlap. The text is scanned once for all phrases, and null input
    returns an empty array.
    """
    phrases = list(dict.fromkeys(phrase.lower() for phrase in phrases if phrase))
    if not phrases:
        return array().cast("array<string>")
    # Consume only the character before a phrase, so matches can overlap. That character gets a
    # cheap ASCII check first; the full Unicode check runs only after the lookahead succeeds.
    pattern = f"[^a-z](?=({_build_longest_match_pattern(phrases)})(?!{WORD_CHAR}))(?<!{WORD_CHAR})"
    matched = regexp_extract_all(concat_ws("", lit(" "), lower(text)), lit(pattern), 1)
    return array_intersect(lit(phrases), _add_prefix_phrases(matched, phrases))


def _build_longest_match_pattern(phrases: Sequence[str]) -> str:
    """Build a regex that branches on the first character, then tries the longest phrase first."""
    branches = []
    for first_char, group in groupby(sorted(phrases), key=itemgetter(0)):
        suffixes = sorted((phrase[1:] for phrase in group), key=len, reverse=True)
        branches.append(
            f"{re.escape(first_char)}(?:{'|'.join(map(re.escape, suffixes))})"
        )
    return "|".join(branches)


def _add_prefix_phrases(matched: Column, phrases: Sequence[str]) -> Column:
    """Add prefix phrases shadowed by a longer match, such as "sql" in "sql server"."""
    phrase_set = set(phrases)
    entries = []
    for phrase in phrases:
        prefixes = phrase_set.intersection(
            phrase[: sep.start()] for sep in re.finditer(r"\W", phrase)
        )
        if prefixes:
            entries += [lit(phrase), lit([phrase, *sorted(prefixes)])]
    if not entries:
        return matched
    prefix_map = create_map(*entries)
    return flatten(transform(matched, lambda x: coalesce(prefix_map[x], array(x))))
