import random

import pytest

from forecourt.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_words
from tests.helpers import to_multiset
from tests.llm.brute_force import repeated_words
from tests.llm.corpora import (
    make_documents_df,
    preserves_extra_columns,
    generate_words,
    generate_corpus_with_duplicates,
    split_words,
)


def results_by_doc_id(rows):
    return {
        row.doc_id: ([tuple(span) for span in row.removed], row.kept_text)
        for row in rows
    }


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [1, 6, 35, 50])
def test_remove_repeated_words_matches_brute_force(spark, small_buckets, window):
    corpus = generate_corpus_with_duplicates(window)
    rows = remove_repeated_words(
        make_documents_df(spark, corpus), window, keep_layout=False
    ).collect()
    assert results_by_doc_id(rows) == repeated_words(corpus, window)
    assert all(row.n_words == len(split_words(row.text)) for row in rows)
    assert all(
        row.n_words - row.n_removed == len(split_words(row.kept_text)) for row in rows
    )
    assert preserves_extra_columns(rows)


def test_detects_full_window_at_every_offset_and_ignores_shorter_repeats(spark):
    corpus = []
    for left_offset in range(21):
        for right_offset in range(21):
            for length in (34, 35):
                passage = [f"p{len(corpus)}.{i}" for i in range(length)]
                for offset in (left_offset, right_offset):
                    unique_prefix = [f"d{len(corpus)}.{i}" for i in range(offset)]
                    corpus.append((len(corpus), " ".join(unique_prefix + passage)))
    result_df = remove_repeated_words(make_documents_df(spark, corpus)).select(
        "doc_id", "n_removed"
    )
    assert dict(result_df.collect()) == {
        doc_id: 35 * (doc_id % 4 > 1) for doc_id, _ in corpus
    }


def test_detects_repeat_at_end_of_long_document(spark):
    words = generate_words(random.Random(0), 200_000)
    corpus = [(1, " ".join(words)), (2, " ".join(words[-40:]))]
    actual = results_by_doc_id(
        remove_repeated_words(
            make_documents_df(spark, corpus), keep_layout=False
        ).collect()
    )
    assert actual == {1: ([(199_960, 40)], " ".join(words[:-40])), 2: ([(0, 40)], "")}


def test_preserves_whitespace_and_treats_duplicate_rows_as_repeats(spark):
    corpus = [
        (1, "x\na  b\ty"),
        (None, "a b"),
        *[(2, "c d")] * 9,
        (2, "e f"),
        (None, None),
    ]
    result_df = remove_repeated_words(make_documents_df(spark, corpus), window=2)
    assert to_multiset(result_df.select("doc_id", "kept_text")) == to_multiset(
        [(1, "x\n\ty"), (None, ""), *[(2, "")] * 9, (2, "e f"), (None, "")]
    )
