import random

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm.suffix_array import visit_sorted_suffixes
from forecourt.llm.suffix_dedup import remove_repeated_bytes
from forecourt.llm.support.parcels import PACKED_SCHEMA, parcel, map_packed_rows
from forecourt.storage.scratch import Workspace
from tests.helpers import to_multiset
from tests.llm.brute_force import repeated_bytes
from tests.llm.corpora import (
    make_documents_df,
    preserves_extra_columns,
    generate_words,
    generate_corpus_with_duplicates,
)


def results_by_doc_id(rows):
    return {
        row.doc_id: ([tuple(span) for span in row.removed], bytes(row.kept))
        for row in rows
    }


@pytest.mark.parametrize("depth", [2, 100])
def test_suffix_array_is_sorted_up_to_depth(spark, small_buckets, depth):
    rng = random.Random(depth)
    strings = [
        b"mississippi",
        b"a",
        b"ab",
        b"\0" * 301,
        b"\xff" * 200,
        "字".encode() * 90,
    ]
    strings += [
        bytes(rng.choices(b"ab", [30, 1], k=rng.randint(1, 400))) for _ in range(20)
    ]
    blocks = [
        parcel(
            block_id,
            {"bytes": np.frombuffer(text, np.int8), "wanted": np.ones(len(text), int)},
        )
        for block_id, text in enumerate(strings)
    ]
    total_bytes = sum(map(len, strings))

    def build_payload(block_id, _, offsets):
        return {"string": np.full(len(offsets), block_id), "start": offsets}

    def to_record_batch(range_id, suffixes):
        sort_keys = (range_id << 32) + np.arange(len(suffixes["start"]))
        return pa.record_batch({"place": sort_keys, **suffixes})

    with Workspace(spark) as workspace:
        blocks_df = workspace.store(
            spark.createDataFrame(pa.Table.from_batches(blocks), PACKED_SCHEMA)
        )
        ranges_df = visit_sorted_suffixes(
            blocks_df, total_bytes, total_bytes, depth, build_payload, parcel, workspace
        )
        rows = sorted(
            map_packed_rows(
                ranges_df, to_record_batch, "place long, string long, start long"
            ).collect()
        )

    assert (
        len({(string_id, start) for _, string_id, start in rows})
        == len(rows)
        == total_bytes
    )
    prefixes = [
        strings[string_id][start : start + depth] for _, string_id, start in rows
    ]
    assert prefixes == sorted(prefixes)
    assert len({sort_key >> 32 for sort_key, _, _ in rows}) > 1


@pytest.mark.parametrize("length", [5, 30, 100])
def test_remove_repeated_bytes_matches_brute_force(spark, small_buckets, length):
    corpus = generate_corpus_with_duplicates(length, size=20 if length < 10 else 100)
    rows = remove_repeated_bytes(
        make_documents_df(spark, corpus), length, as_text=False
    ).collect()
    assert results_by_doc_id(rows) == repeated_bytes(corpus, length)
    assert all(row.n_bytes == len((row.text or "").encode()) for row in rows)
    assert all(row.n_bytes - row.n_removed == len(row.kept) for row in rows)
    assert preserves_extra_columns(rows)


def test_handles_long_documents_and_ignores_repeats_below_min_length(spark):
    long_text = (
        " ".join(generate_words(random.Random(0), 90_000))
        .encode("ascii", "ignore")
        .decode()
    )
    corpus = [
        (1, long_text + long_text[1_000:1_100]),
        (2, f"<{long_text[-300:-201]}>{long_text[-150:-50]}!"),
        (3, "ab" * 50_000),
        (4, long_text[5_000:5_050]),
        (5, long_text[5_050:5_100]),
    ]
    rows = remove_repeated_bytes(
        make_documents_df(spark, corpus), as_text=False
    ).collect()
    assert results_by_doc_id(rows) == repeated_bytes(corpus, 100)
    assert results_by_doc_id(rows)[2][0] == [(101, 100)]


def test_handles_null_and_duplicate_ids_and_split_multibyte_characters(spark):
    corpus = [
        (None, "abcd!"),
        (7, "abcd"),
        (7, "abcd"),
        (7, "wxyé"),
        (8, "-wxyè-"),
        (9, None),
    ]
    result_df = remove_repeated_bytes(make_documents_df(spark, corpus), length=4)
    assert to_multiset(result_df.select("doc_id", "n_removed", "kept")) == to_multiset(
        [
            (None, 4, "!"),
            (7, 0, "abcd"),
            (7, 0, "abcd"),
            (7, 0, "wxyé"),
            (8, 4, "--"),
            (9, 0, ""),
        ]
    )
