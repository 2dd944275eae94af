"""Brute-force reference implementations of the deduplication operators."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import combinations, groupby

from tests.llm.corpora import lower, split_words

Corpus = Sequence[tuple[int, str | None]]


def find_true_runs(flags: Sequence[bool]) -> list[tuple[int, int]]:
    """Return the start index and length of each maximal run of True values."""
    groups = (
        (flag, list(group))
        for flag, group in groupby(range(len(flags)), flags.__getitem__)
    )
    return [(indices[0], len(indices)) for flag, indices in groups if flag]


def shingles(text: str | None, width: int) -> frozenset:
    words = split_words(lower(text))
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def links(
    corpus: Corpus, width: int, threshold_percent: int
) -> dict[tuple[int, int], int]:
    """Map each (smaller ID, larger ID) pair meeting the Jaccard threshold to its intersection size."""
    sets = {doc_id: shingles(text, width) for doc_id, text in corpus}
    return {
        (a, b): len(sets[a] & sets[b])
        for a, b in combinations(sorted(sets), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_percent * len(sets[a] | sets[b])
    }


def components(
    corpus: Corpus, width: int = 5, threshold_percent: int = 75
) -> dict[int, int]:
    labels = {doc_id: doc_id for doc_id, _ in corpus}
    for a, b in links(corpus, width, threshold_percent):
        low, high = sorted([labels[a], labels[b]])
        labels = {
            doc_id: low if label == high else label for doc_id, label in labels.items()
        }
    return labels


def repeated_bytes(corpus: Corpus, length: int) -> dict[int, tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each document ID."""
    seen, results = set(), {}
    for doc_id, text in sorted(corpus):
        data = (text or "").encode()
        removed = [False] * len(data)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed[start : start + length] = [True] * length
            seen.add(data[start : start + length])
        results[doc_id] = find_true_runs(removed), bytes(
            b for b, flag in zip(data, removed) if not flag
        )
    return results


def repeated_words(corpus: Corpus, window: int) -> dict[int, tuple[list, str]]:
    """Return the removed spans and remaining words for each document ID."""
    tokenized = [(doc_id, tuple(split_words(text))) for doc_id, text in corpus]
    ngram_counts = Counter(
        words[start : start + window]
        for _, words in tokenized
        for start in range(len(words))
    )
    results = {}
    for doc_id, words in tokenized:
        removed = [False] * len(words)
        for start in range(len(words) - window + 1):
            if ngram_counts[words[start : start + window]] > 1:
                removed[start : start + window] = [True] * window
        results[doc_id] = find_true_runs(removed), " ".join(
            w for w, flag in zip(words, removed) if not flag
        )
    return results
