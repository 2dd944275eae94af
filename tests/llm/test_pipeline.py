"""End-to-end tests that each pipeline stage handles the cases injected into a synthetic corpus."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from forecourt.storage.scratch import materialise
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    preserves_extra_columns,
    generate_words,
)

JUNK, COPY, NEAR_COPY, QUOTER, LEAK = range(1_000, 1_005)
CLEAN_DOC_IDS = [doc_id for doc_id in range(150) if doc_id % 3]


def write(source_dir, corpus, labels, benchmark_items):
    ids = [doc_id for doc_id, _ in corpus]
    texts = [text for _, text in corpus]
    documents = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "source": pa.array(
            [("web", None)[index % 2] for index in range(len(ids))], pa.string()
        ),
        "n_chars": pa.array([len(text or "") for text in texts], pa.int64()),
        **dict.fromkeys(
            [*CONFLICTING_COLUMNS, "score", "kept"],
            pa.array(["mine"] * len(ids), pa.string()),
        ),
    }
    tables = {
        "documents": documents,
        "labels": {"doc_id": list(labels), "quality": list(labels.values())},
        "benchmark": {
            "item_id": list(range(len(benchmark_items))),
            "text": benchmark_items,
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), source_dir / f"{name}.parquet")
    return str(source_dir)


@pytest.fixture
def planted(tmp_path):
    rng = random.Random(0)
    texts = {
        n: (" " if n in CLEAN_DOC_IDS else " | ").join(generate_words(rng, 150))
        for n in range(150)
    }
    benchmark_item = " ".join(generate_words(rng, 12))
    labels = {doc_id: int(doc_id in CLEAN_DOC_IDS) for doc_id in texts} | {
        -1: 1,
        -2: 1,
        -3: 1,
    }
    texts |= {
        JUNK: " | ".join(generate_words(rng, 99)),
        COPY: texts[1],
        NEAR_COPY: texts[2] + " more",
        QUOTER: " ".join(generate_words(rng, 90)) + "." + texts[4][:500],
        LEAK: " ".join([*generate_words(rng, 90), benchmark_item]),
        -1: None,
        -2: "",
        -3: " ",
    }
    return texts, write(
        tmp_path, [*texts.items(), (5, texts[5])], labels, [benchmark_item]
    )


def test_each_stage_affects_only_its_target_documents(spark, planted):
    texts, source_dir = planted
    docs_df = spark.read.parquet(f"{source_dir}/documents.parquet")
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialise(stage(spark, docs_df, source_dir))
        stage_outputs.append(docs_df.collect())
        assert preserves_extra_columns(stage_outputs[-1])
    filtered_ids, deduped_ids, span_deduped_ids, decontaminated_ids, _ = (
        [row.doc_id for row in rows] for rows in stage_outputs
    )

    unchanged_ids = [-3, -2, -1, *CLEAN_DOC_IDS]
    assert Counter(filtered_ids) == Counter(
        [*unchanged_ids, 5, COPY, NEAR_COPY, QUOTER, LEAK]
    )
    assert (
        sorted(deduped_ids)
        == sorted(span_deduped_ids)
        == [*unchanged_ids, QUOTER, LEAK]
    )
    (changed_row,) = [row for row in stage_outputs[2] if row.text != texts[row.doc_id]]
    assert (changed_row.text, changed_row.n_chars) == (
        texts[QUOTER][:-500],
        len(texts[QUOTER]) - 500,
    )
    assert sorted(decontaminated_ids) == [*unchanged_ids, QUOTER]

    word_counts = Counter(
        row.source for row in stage_outputs[-1] for _ in row.text.split()
    )
    assert word_counts[None] / word_counts["web"] == pytest.approx(2, rel=0.05)


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, write(tmp_path, [], {1: 1}, ["an item"]))
    assert mixed_df.columns[-1] == "copy" and mixed_df.count() == 0
