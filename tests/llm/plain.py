"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def remove_repeated_spans(texts, size):
    """Return the removed byte ranges and the remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + size]
        for data in encoded_texts
        for i in range(len(data) - size + 1)
    )
    results = []
    for data in encoded_texts:
        mask = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if window_counts[data[i : i + size]] > 1:
                mask[i : i + size] = b"\1" * size
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        results.append(
            (spans, bytes(byte for byte, removed in zip(data, mask) if not removed))
        )
    return results


def extract_shingles(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def find_jaccard_components(rows, width, threshold):
    """Return (id, shingle count, minimum ID in component, degree) for each (id, text) row."""
    shingle_sets = [extract_shingles(text, width) for _, text in rows]
    min_similarity = Fraction(str(threshold))
    adjacency = defaultdict(list)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if 0 < threshold * max(len(a), len(b)) <= min(len(a), len(b)) + 1:
            if (overlap := len(a & b)) and overlap >= min_similarity * (
                len(a) + len(b) - overlap
            ):
                adjacency[i].append(j)
                adjacency[j].append(i)
    results = []
    for i, (doc_id, _) in enumerate(rows):
        visited, queue = {i}, [i]
        for node in queue:
            queue += (unvisited := set(adjacency[node]) - visited)
            visited |= unvisited
        component_id = min({rows[node][0] for node in visited} - {None}, default=None)
        results.append((doc_id, len(shingle_sets[i]), component_id, len(adjacency[i])))
    return results
