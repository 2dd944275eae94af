"""Test the vectorised helpers against plain Python, and check that hot keys do not cause skew."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.support.arrays import merge_ranges, composite_sort_key
from forecourt.llm.support.documents import to_keyed_texts, take_keys
from forecourt.llm.support.hashing import (
    byte_window_hashes,
    window_hashes_at,
    mix64,
    rolling_hashes,
)
from forecourt.llm.support.marks import (
    find_repeated_spans,
    partition_marks,
    screening_hashes,
)
from forecourt.llm.support.parcels import PACKED_SCHEMA, Exchange, map_buckets
from forecourt.llm.support.texts import ALPHANUMERIC, NON_SPACE, TextBuffer, Words
from tests.llm import corpora
from tests.llm.brute_force import find_true_runs

hypothesis_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=60
)
integers = st.one_of(st.integers(-2, 2), st.integers(-(2**63), 2**63 - 1))


def is_same_grouping(left, right) -> bool:
    return len(set(left)) == len(set(right)) == len(set(zip(left, right, strict=True)))


@hypothesis_settings
@given(st.lists(st.tuples(integers, integers, integers), min_size=1))
def test_composite_sort_key_preserves_order_and_ties(rows):
    sort_keys = composite_sort_key(*np.array(rows).T).tolist()
    assert [row for _, row in sorted(zip(sort_keys, rows))] == sorted(rows)
    assert is_same_grouping(sort_keys, rows)


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(0, 30), st.integers(1, 9))))
def test_merge_ranges_returns_contiguous_covered_runs(ranges):
    merged = merge_ranges(*np.array(ranges, np.int64).reshape(-1, 3).T)
    covered = {
        (group, start + offset)
        for group, start, length in ranges
        for offset in range(length)
    }
    expected = [
        (g, *run)
        for g in (0, 1)
        for run in find_true_runs([(g, p) in covered for p in range(40)])
    ]
    assert list(zip(*merged)) == expected


@pytest.mark.parametrize(
    ("table", "pattern"),
    [
        (NON_SPACE, corpora.NON_SPACE_PATTERN),
        (ALPHANUMERIC, corpora.ALPHANUMERIC_PATTERN),
    ],
)
@hypothesis_settings
@given(
    st.lists(
        st.none() | st.text("aaaaaaaAÉ1_ \n\x0b\x1c\x00 ", max_size=60), min_size=1
    )
)
def test_word_hashes_match_only_for_equal_words(table, pattern, texts):
    words = Words(TextBuffer(text and text.encode() for text in texts), table)
    expected = [corpora.split_words(corpora.lower(text), pattern) for text in texts]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert is_same_grouping(words.hashes(lower=True).tolist(), sum(expected, []))


@pytest.mark.parametrize("width", [1, 5, 8, 13, 35, 64, 100])
def test_window_hashes_do_not_collide(width):
    # The Thue-Morse sequence is the classic way to make polynomial hashes collide.
    data = bytes(position.bit_count() % 2 for position in range(3_000))
    windows = [data[start : start + width] for start in range(len(data) - width + 1)]
    assert is_same_grouping(
        byte_window_hashes(np.frombuffer(data, np.uint8), width).tolist(), windows
    )

    symbols = mix64(np.array(list(data)) + 1)
    hashes = rolling_hashes(symbols, width)
    assert is_same_grouping(hashes.tolist(), windows)
    assert (
        window_hashes_at(symbols, np.array([0, 7]), width).tolist()
        == hashes[[0, 7]].tolist()
    )


def test_hot_key_does_not_skew_buckets(spark, small_buckets):
    def emit_word_marks(texts, batch):
        words = Words(texts)
        doc_indices, word_indices = words.windows(1)
        span_columns = {
            "start": word_indices - words.firsts[doc_indices],
            "length": np.ones_like(word_indices),
        }
        yield {
            **screening_hashes(words.hashes()),
            **take_keys(batch, doc_indices),
            **span_columns,
        }

    docs_df = spark.range(300, numPartitions=20).selectExpr(
        "id AS doc_id", "'hot ' || id AS text"
    )
    packed_df = partition_marks(
        to_keyed_texts(docs_df), emit_word_marks, Exchange(64, fan_out=64)
    )
    by_bucket = packed_df.selectExpr(
        "bucket", "length(arrays.length) - 1 AS marks"
    ).groupBy("bucket")
    assert max(mark_count for _, mark_count in by_bucket.sum("marks").collect()) < 100

    span_rows = find_repeated_spans(
        to_keyed_texts(docs_df), emit_word_marks, Exchange(64, fan_out=4)
    ).collect()
    assert [[tuple(span) for span in row.spans] for row in span_rows] == [
        [(0, 1)]
    ] * 300


def test_exchange_routes_to_all_buckets_with_limited_fan_out(spark):
    exchange = Exchange(buckets=100, fan_out=5)
    values = np.arange(3_000)
    packed_batch = exchange.send(values % 100, {"value": values})
    assert packed_batch.num_rows == 5

    def to_record_batch(bucket, records):
        return pa.record_batch(
            {"bucket": [bucket], "values": [sorted(records["value"])]}
        )

    routed_df = exchange.deliver(
        spark.createDataFrame(pa.table(packed_batch), PACKED_SCHEMA)
    )
    actual = dict(
        map_buckets(
            routed_df, to_record_batch, "bucket long, values array<long>"
        ).collect()
    )
    assert actual == {bucket: list(range(bucket, 3_000, 100)) for bucket in range(100)}
