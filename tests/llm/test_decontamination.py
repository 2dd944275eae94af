"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random

import pytest

from forecourt.llm.decontamination import drop_contaminated, find_contamination
from tests.helpers import to_multiset
from tests.llm.brute_force import find_true_runs
from tests.llm.corpora import (
    ALPHANUMERIC_PATTERN,
    make_documents_df,
    preserves_extra_columns,
    lower,
    generate_corpus_with_duplicates,
    split_words,
)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string").coalesce(1)


def brute_force_contamination(text, items, window):
    doc_words = split_words(lower(text), ALPHANUMERIC_PATTERN)
    hit_mask = [False] * len(doc_words)
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(lower(item_text), ALPHANUMERIC_PATTERN)
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + width]) in ngrams:
                hit_mask[start : start + width] = [True] * width
                matched_ids.add(item_id)
    return (
        len(doc_words),
        sum(hit_mask),
        sorted(map(str, matched_ids - {None})),
        find_true_runs(hit_mask),
    )


@pytest.mark.parametrize("automaton_text_bytes", [500_000, 900])
def test_matches_brute_force_with_single_or_multiple_scans(spark, automaton_text_bytes):
    rng = random.Random(0)
    corpus = generate_corpus_with_duplicates(0)
    excerpts = [
        split_words(text)[rng.randint(0, 9) :][: rng.randint(1, 20)]
        for _, text in corpus[:25]
    ]
    items = [(index * 7, ", ".join(excerpt)) for index, excerpt in enumerate(excerpts)]
    items += [items[3], (1, None), (2, "?!"), (None, "ONE"), (3, items[4][1])]

    actual = find_contamination(
        make_documents_df(spark, corpus),
        make_benchmark_df(spark, items),
        automaton_text_bytes=automaton_text_bytes,
    ).collect()
    assert len(actual) == len(corpus) and preserves_extra_columns(actual)
    for row in actual:
        spans = [(hit.first_word, hit.n_words) for hit in row.hits]
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            spans,
        ) == brute_force_contamination(row.text, items, 10)


def test_hit_offsets_refer_to_original_text(spark):
    schema = "item_id string, question string, answer string"
    benchmark_df = spark.createDataFrame(
        [("q1", "Who wrote the café's menu?", "Zoë did")], schema
    )
    text = (
        "Ça \U0001f600 " * 100_000
        + "-- WHO  wrote\nthe café's MENU? Perhaps... Zoë, did."
    )
    (row,) = find_contamination(
        make_documents_df(spark, [(1, text)]),
        benchmark_df,
        item_columns=["question", "answer"],
    ).collect()
    assert [text[hit.start : hit.end] for hit in row.hits] == [
        "WHO  wrote\nthe café's MENU",
        "Zoë, did",
    ]
    assert row.item_ids == ["q1"]


def test_matches_only_whole_words_within_one_document(spark):
    clean_rows = [
        (1, "say red"),
        (2, "fox now"),
        (3, "bred fox"),
        (3, "red foxes"),
        (None, None),
    ]
    docs_df = make_documents_df(
        spark, [*clean_rows, (4, "a Red-fox"), (4, "a Red-fox")]
    ).coalesce(1)
    decontaminated_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(1, "red fox")])
    )
    assert decontaminated_df.columns == docs_df.columns
    assert to_multiset(decontaminated_df.select("doc_id", "text")) == to_multiset(
        clean_rows
    )
    assert drop_contaminated(docs_df, make_benchmark_df(spark, [])).count() == 7
