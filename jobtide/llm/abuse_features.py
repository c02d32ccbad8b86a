"""Dense toxicity features: static and learned terms, second-person address, caps and obfuscation."""

import string

import numpy as np

from jobtide.llm.arrays import (
    HashIndex,
    TextBatch,
    WordListIndex,
    combine_hashes,
    run_start_mask,
    hash_spans,
    concat_ranges,
    runs,
    safe_ratio,
)

# Common abusive terms in English. Terms in other languages are learned from labelled data.
INSULTS = """
    clown coward creep disgusting dumb fool freak idiot idiots ignorant imbecile jerk liar loser
    losers moron morons pathetic scum stupid trash ugly useless vermin worthless
""".split()
PROFANITY = (
    "arse ass asshole bastard bitch bullshit crap damn fuck fucking piss shit".split()
)
THREATS = "choke destroy die hurt kill murder punch shoot stab strangle".split()
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself u ur du dich dir dein deine tu toi vous votre tú usted ustedes
""".split()
# Leetspeak characters mapped to the letters they replace.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

# Term lengths per word: 0 is the whole word; the others are prefixes that approximate its stem.
TERM_LENGTHS = (0, 4, 6)
# Minimum toxic fraction of the documents containing a learned term for it to be suspect or strong.
SUSPECT, STRONG = 0.5, 0.75
PROXIMITY_WINDOW_WORDS = 4

_LEXICONS = ("insult", "profanity", "threat", "suspect", "strong", "stem", "abusive")
# Constraint per feature: 1 if the score is non-decreasing in it, 0 if unconstrained.
MONOTONE_CONSTRAINTS = {
    **{
        f"{lexicon}_{metric}": 1
        for lexicon in _LEXICONS
        for metric in ("density", "variety")
    },
    "addressed_density": 1,
    "address_proximity": 1,
    "second_person_density": 0,
    "capital_share": 1,
    "exclamation_rate": 1,
    "punctuation_rate": 0,
    "disguise_rate": 1,
    "stretch_rate": 1,
    "words": 0,
}

_INSULT, _PROFANITY, _THREAT, _YOU = range(1, 5)


class NormalizedWords:
    """Lowercase words from a batch of texts, with leetspeak decoded and elongation collapsed."""

    def __init__(self, texts: list[str]):
        self.texts = TextBatch(texts)
        self.is_letter = self.texts.each(str.isalpha)
        code_points = self.texts.each(
            lambda char: ord(LEETSPEAK_MAP.get(char, char).lower()[0]), np.uint32
        )

        # Leetspeak and asterisks count as obfuscation between two letters. A single leetspeak
        # digit needs a letter on only one side.
        starts, ends = runs(
            self.texts.each(lambda char: char in LEETSPEAK_MAP or char == "*")
        )
        prev_alpha = self.is_letter[starts - 1]
        next_alpha = self.is_letter[ends]
        is_digit = self.texts.each(str.isdigit)
        is_single = (ends - starts == 1) & ~is_digit[starts - 1] & ~is_digit[ends]
        obfuscated = np.where(
            is_single & is_digit[starts],
            prev_alpha | next_alpha,
            prev_alpha & next_alpha,
        )
        self.is_disguise = np.zeros(len(code_points), bool)
        self.is_disguise[
            concat_ranges(starts[obfuscated], (ends - starts)[obfuscated])
        ] = True

        # Collapse runs of three or more identical letters to one.
        in_word = self.is_letter | self.is_disguise
        is_repeat = in_word & ~run_start_mask(code_points)
        self.is_stretch = (
            is_repeat
            & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
            & np.roll(in_word, 1)
        )
        self.words = self.texts.spans(in_word)
        drop_indices = np.flatnonzero(self.is_stretch)
        self._letters = np.delete(code_points, drop_indices)
        self._starts = self.words.starts - np.searchsorted(
            drop_indices, self.words.starts
        )
        self._ends = self.words.ends - np.searchsorted(drop_indices, self.words.ends)

    def terms(self, length: int) -> np.ndarray:
        """Hash the first `length` letters of each word, or the whole word if `length` is 0."""
        ends = np.minimum(self._ends, self._starts + length) if length else self._ends
        return hash_spans(self._letters, self._starts, ends) + np.uint64(length)


class Lexicon:
    """Static word lists plus learned terms, scored by the toxic fraction of their documents."""

    def __init__(self, terms: np.ndarray, toxic_rates: np.ndarray):
        self._index = HashIndex(terms)
        self._shares = np.append(toxic_rates, 0)
        self._lists = WordListIndex(
            {
                _INSULT: INSULTS,
                _PROFANITY: PROFANITY,
                _THREAT: THREATS,
                _YOU: SECOND_PERSON,
            }
        )

    def features(self, texts: list[str]) -> np.ndarray:
        """Build a feature matrix: one row per text, one column per `MONOTONE_CONSTRAINTS` key."""
        normalized = NormalizedWords(texts)
        words = normalized.words
        characters = normalized.texts
        word_hashes, *stem_hashes = (
            normalized.terms(length) for length in TERM_LENGTHS
        )
        categories = self._lists.find(word_hashes)
        word_scores = self._shares[self._index.find(word_hashes)]
        stem_scores = np.maximum.reduce(
            [self._shares[self._index.find(hashes)] for hashes in stem_hashes]
        )
        is_abusive = ((categories > 0) & (categories != _YOU)) | (
            np.maximum(word_scores, stem_scores) >= STRONG
        )
        match_masks = (
            *(categories == category for category in (_INSULT, _PROFANITY, _THREAT)),
            word_scores >= SUSPECT,
            word_scores >= STRONG,
            stem_scores >= SUSPECT,
            is_abusive,
        )

        n_words, feature_values = words.per_text, {}
        for lexicon, positions in zip(_LEXICONS, map(np.flatnonzero, match_masks)):
            word_doc_keys = combine_hashes(
                word_hashes[positions], words.owners[positions].view(np.uint64)
            )
            distinct_positions = positions[
                np.unique(word_doc_keys, return_index=True)[1]
            ]
            feature_values[f"{lexicon}_density"] = safe_ratio(
                words.count(positions), n_words
            )
            feature_values[f"{lexicon}_variety"] = words.count(distinct_positions)

        abuse_positions = np.flatnonzero(is_abusive)
        distances = _nearest_target_distances(
            abuse_positions, np.flatnonzero(categories == _YOU), words.owners
        )
        proximity = np.zeros(len(texts))
        np.maximum.at(
            proximity, words.owners[abuse_positions], 1 / np.maximum(distances, 1)
        )

        def compute_rate(mask: np.ndarray, totals: np.ndarray = n_words) -> np.ndarray:
            return safe_ratio(characters.count(mask), totals)

        n_letters = characters.count(normalized.is_letter)
        feature_values |= {
            "addressed_density": safe_ratio(
                words.count(abuse_positions[distances <= PROXIMITY_WINDOW_WORDS]),
                n_words,
            ),
            "address_proximity": proximity,
            "second_person_density": safe_ratio(
                words.count(categories == _YOU), n_words
            ),
            "capital_share": compute_rate(characters.each(str.isupper), n_letters),
            "exclamation_rate": compute_rate(characters.each("!?".__contains__)),
            "punctuation_rate": compute_rate(
                characters.each(string.punctuation.__contains__)
            ),
            "disguise_rate": compute_rate(normalized.is_disguise),
            "stretch_rate": compute_rate(normalized.is_stretch),
            "words": n_words,
        }
        return np.column_stack([feature_values[name] for name in MONOTONE_CONSTRAINTS])


def _nearest_target_distances(
    positions: np.ndarray, targets: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Return each position's word distance to the nearest target in its text, or inf if none."""
    distances = np.full(len(positions), np.inf)
    if targets.size:
        next_indices = np.searchsorted(targets, positions)
        for candidate_indices in (next_indices - 1, next_indices):
            target = targets.take(candidate_indices, mode="clip")
            distance = np.where(
                doc_indices[target] == doc_indices[positions],
                np.abs(target - positions),
                np.inf,
            )
            distances = np.minimum(distances, distance)
    return distances
