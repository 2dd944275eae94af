import random

import numpy as np
import pytest

from forecourt.llm.divide_skip import InvertedIndex
from forecourt.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.helpers import to_multiset
from tests.llm.brute_force import components, links, shingles
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    preserves_extra_columns,
    generate_words,
    generate_corpus_with_duplicates,
)


def classes(corpus, width):
    canonical_ids = {}
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in sorted(corpus)}
    return {
        doc_id: canonical_ids.setdefault(shingle_set, doc_id) if shingle_set else doc_id
        for doc_id, shingle_set in shingle_sets.items()
    }


@pytest.mark.parametrize("seed", range(5))
def test_divide_skip_returns_exactly_the_sets_meeting_overlap_threshold(seed):
    rng = random.Random(seed)
    token_sets = [
        {int(rng.paretovariate(0.4)) for _ in range(rng.randint(1, 60))}
        for _ in range(150)
    ]
    tokens = np.array([token for token_set in token_sets for token in token_set])
    index = InvertedIndex(
        tokens, np.array([len(token_set) for token_set in token_sets])
    )
    for query in token_sets[:40]:
        threshold = rng.randint(1, len(query))
        eligible = np.array([rng.random() < 0.8 for _ in token_sets])
        actual = index.search(np.array(list(query)), threshold, eligible)
        overlaps = [
            (n, len(query & token_set))
            for n, token_set in enumerate(token_sets)
            if eligible[n]
        ]
        assert list(actual) == [(n, size) for n, size in overlaps if size >= threshold]


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (2, 40)])
def test_groups_match_brute_force(spark, small_buckets, width, percent):
    rng = random.Random(percent)
    original = generate_words(rng, 100)
    edit_chain = [generate_words(rng, 100)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    near_duplicates = [
        *edit_chain,
        *(apply_random_edits(rng, original, 3) for _ in range(80)),
    ]
    corpus = generate_corpus_with_duplicates(percent) + [
        (10**7 - n, " ".join(words)) for n, words in enumerate(near_duplicates)
    ]

    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, corpus), SimilarityConfig(width, percent)
    )
    component_ids = components(corpus, width, percent)
    canonical_ids = classes(corpus, width)
    assert to_multiset(groups_df) == to_multiset(
        (
            doc_id,
            len(shingles(text, width)),
            component_ids[doc_id],
            canonical_ids[doc_id],
        )
        for doc_id, text in corpus
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, small_buckets):
    corpus = generate_corpus_with_duplicates(3)
    canonical_ids = set(classes(corpus, 5).values())
    expected = links([row for row in corpus if row[0] in canonical_ids], 5, 75)
    actual = find_similar_pairs(make_documents_df(spark, corpus)).collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        (*pair, size) for pair, size in expected.items()
    )
    assert expected and all(0.75 <= row.jaccard < 1 for row in actual)


def test_keeps_one_row_per_duplicate_group(spark):
    long_doc_words = generate_words(random.Random(0), 100_000)
    expected = [
        (1, "a b c d e f g"),
        (3, "p q r s t u"),
        (4, "p q r s t u v"),
        (4, "under the same id"),
        (5, None),
        (6, ""),
        (7, " ".join(long_doc_words)),
        (8, " ".join(long_doc_words[:70_000])),
        (None, "without an id"),
    ]
    row_at_threshold = (2, "A b c d e f g h")
    duplicates = [
        row_at_threshold,
        expected[0],
        (None, "p q  r s t U"),
        (9, " ".join(long_doc_words[9_000:])),
    ]
    actual = drop_near_duplicates(
        make_documents_df(spark, duplicates + expected)
    ).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(expected)
    assert preserves_extra_columns(actual)
