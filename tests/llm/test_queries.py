"""Tests for the corpus queries against sample and empty tables."""

import re
from hashlib import sha256
from html import unescape
from zlib import crc32

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forecourt.llm import queries, sql
from tests.helpers import to_multiset, collect_rows
from tests.llm import brute_force

TABLES = ("documents", "benchmark", "labels", "embeddings", "pages", "conversations")


def read(data_dir, table, *columns):
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


@pytest.fixture(scope="module")
def tiny(test_data):
    return str(test_data / "sf0.001")


@pytest.fixture(scope="module")
def empty(tiny, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_corpus")
    for table in TABLES:
        pq.write_table(
            pq.read_table(f"{tiny}/{table}.parquet")[:0], data_dir / f"{table}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    ["near_duplicates", "benchmark_contamination", "repeated_words", "nearest_vectors"],
)
def test_query_matches_reference_sql(spark, tiny, name):
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(f"CREATE VIEW {table} AS FROM '{tiny}/{table}.parquet'")
    result_df = getattr(queries, name)(spark, tiny)
    expected = connection.execute(getattr(sql, name.upper()))
    assert result_df.columns == [column[0] for column in expected.description]
    assert to_multiset(result_df) == to_multiset(expected.fetchall())


def test_repeated_bytes_matches_brute_force(spark, sample_source):
    expected = brute_force.repeated_bytes(
        read(sample_source, "documents", "doc_id", "text"), 100
    )
    result_df = queries.repeated_bytes(spark, sample_source).drop("n_bytes")
    assert to_multiset(result_df) == to_multiset(
        (
            doc_id,
            sum(length for _, length in spans),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in expected.items()
    )


def test_chat_digests_match_input_hashes(spark):
    # Synthetic conversation.
    rows = [
        (3, 1, "assistant", "né</s>"),
        (3, 0, "user", None),
        (3, 2, "assistant", "\\"),
    ]
    turns_df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    (digest,) = queries.compute_chat_digests(turns_df).collect()
    assert digest[:6] == (
        3,
        3,
        sha256("user\n\nassistant\nné</s>\nassistant\n\\\n".encode()).hexdigest(),
        7,
        sha256("né</s>\\".encode()).hexdigest(),
        len("[INST][/INST]<s>né<\\/s></s><s>\\\\</s>"),
    )
    assert collect_rows(queries.compute_chat_digests(turns_df.limit(0))) == []


def test_quality_scores_are_accurate_on_holdout_without_label_leakage(
    spark, sample_source, tmp_path
):
    labels = dict(read(sample_source, "labels", "doc_id", "quality"))
    scored_rows = queries.quality_scores(spark, sample_source).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    labelled_rows = [row for row in scored_rows if row.doc_id in labels]
    held_out = {row.doc_id: row.predicted for row in labelled_rows if row.held_out}
    assert sum(labels[doc_id] == held_out[doc_id] for doc_id in held_out) >= 0.97 * len(
        held_out
    )

    flipped_labels = [
        quality ^ (doc_id in held_out) for doc_id, quality in labels.items()
    ]
    flipped_table = pa.table({"doc_id": list(labels), "quality": flipped_labels})
    pq.write_table(flipped_table, tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_source}/documents.parquet")
    assert sorted(queries.quality_scores(spark, tmp_path).collect()) == sorted(
        scored_rows
    )


def test_license_report_counts_base_phrases_and_lists_all_labels(spark, tmp_path):
    texts = ["CC BY-NC. All rights reserved, or under the MIT License; cc by nc", None]
    pq.write_table(
        pa.table({"doc_id": [1, 2], "text": texts}), tmp_path / "documents.parquet"
    )
    assert sorted(collect_rows(queries.license_report(spark, tmp_path))) == [
        (1, 14, 3, 0, 11, "cc-by-nc,mit", "all-rights-reserved,cc-by-nc,mit", 1.0),
        (2, 0, 0, None, None, "", "", 0.0),
    ]


def test_page_texts_extracts_article_text(spark, sample_source):
    def extract_article_text(html):
        blocks = re.split(
            r"</?(?:h1|p|br)>", re.search("<article>(.*)</article>", html, re.S)[1]
        )
        lines = (
            " ".join(unescape(block.replace("<b>", "")).split()) for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = read(sample_source, "pages", "page_id", "html")
    expected = [(page_id, extract_article_text(html)) for page_id, html in pages]
    result_df = queries.page_texts(spark, sample_source).drop("url")
    assert to_multiset(result_df) == to_multiset(
        (page_id, text, len(text)) for page_id, text in expected
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicates,
        queries.benchmark_contamination,
        queries.repeated_bytes,
        queries.page_texts,
        queries.quality_scores,
        queries.source_mix,
        queries.repeated_words,
        queries.nearest_vectors,
        queries.license_report,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, empty, query):
    assert collect_rows(query(spark, empty)) == []
