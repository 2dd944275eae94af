"""Queries that run each corpus operator on a full table with production settings.

Each query takes a session and a folder of ``<table>.parquet`` and returns a compact report. Texts
are reported as SHA-256 digests so that runs can be compared; the underlying operators return the
full texts and spans.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.llm.chat import ChatCodec, format_turns, load_tokenizer, decode_turns
from forecourt.llm.decontamination import find_contamination
from forecourt.llm.html_extraction import extract_main_text
from forecourt.llm.jaccard import find_near_duplicate_groups
from forecourt.llm.license_templates import BASE_PHRASES, TEMPLATES
from forecourt.llm.licenses import scan_licenses
from forecourt.llm.mixing import MixConfig, cyclic_weights, plan_mix
from forecourt.llm.quality import QualityModel, train_quality_model
from forecourt.llm.substring_dedup import remove_repeated_words
from forecourt.llm.suffix_dedup import remove_repeated_bytes
from forecourt.llm.top_k import quantise, top_k_inner_products
from forecourt.storage.files import Path, join_path

QUALITY_THRESHOLD = 0.3
MIX = MixConfig(cyclic_weights([1, 2, 3]), share=1.0, max_copies=3)

_CHAT_DIGEST = pa.struct(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_DIGESTS_PER_BATCH = 10_000


def read_table(spark: SparkSession, folder: Path, name: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def near_duplicates(spark: SparkSession, folder: Path) -> DataFrame:
    """Group near-duplicate documents using 5-word shingles and Jaccard similarity >= 0.75."""
    return find_near_duplicate_groups(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: Path) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: matched words and items."""
    benchmark = read_table(spark, folder, "benchmark")
    return find_contamination(_texts(spark, folder), benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_bytes(spark: SparkSession, folder: Path) -> DataFrame:
    """Summarise each document after deduplicating 100-byte substrings, keeping the first copy."""
    return remove_repeated_bytes(
        _texts(spark, folder), length=100, as_text=False
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def compute_chat_digests(turns: DataFrame, codec: ChatCodec | None = None) -> DataFrame:
    """Format conversations and hash the text decoded from each one's token ids and loss masks.

    SHA-256 must be computed sequentially, so each conversation is streamed through a single task,
    one batch at a time. Encoding and decoding run beforehand, in parallel across all tasks.
    """
    codec = codec or ChatCodec(load_tokenizer())
    decoded = decode_turns(format_turns(turns, codec), codec).select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        "order",
        "role",
        "text",
        "loss_text",
        F.length("formatted").alias("formatted_chars"),
        F.size("input_ids").alias("n_tokens"),
    )
    ordered = decoded.repartition("conv_id").sortWithinPartitions("conv_id", "order")
    return ordered.mapInArrow(
        _digest_conversations, from_arrow_schema(pa.schema(_CHAT_DIGEST))
    )


def page_texts(spark: SparkSession, folder: Path) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def fit_quality_model(spark: SparkSession, folder: Path) -> QualityModel:
    """Train the quality classifier, excluding the held-out labels."""
    labels = read_table(spark, folder, "labels").where(~_is_held_out())
    return train_quality_model(_texts(spark, folder), labels, "quality")


def quality_scores(spark: SparkSession, folder: Path) -> DataFrame:
    """Score each document's quality. 20% of the ids are held out for measuring accuracy."""
    scored = fit_quality_model(spark, folder).score(_texts(spark, folder))
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, folder: Path) -> DataFrame:
    """Report the words sampled per document, with source weights cycling through 1, 2 and 3."""
    return plan_mix(read_table(spark, folder, "documents"), MIX).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "rate",
    )


def repeated_words(spark: SparkSession, folder: Path) -> DataFrame:
    """Summarise each document after removing all occurrences of duplicated 35-word windows."""
    return remove_repeated_words(
        _texts(spark, folder), window=35, keep_layout=False
    ).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def nearest_vectors(spark: SparkSession, folder: Path) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding by quantised inner product."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantise(F.col("embedding"), 64).alias("vector")
    )
    return top_k_inner_products(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def license_report(spark: SparkSession, folder: Path) -> DataFrame:
    """Report the licenses detected in each document and the positions of the three base phrases."""
    base_template_ids = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    base_matches = F.filter(
        "matches", lambda match: match["template"].isin(base_template_ids)
    )
    positions = F.flatten(base_matches["exact_starts"])

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return scan_licenses(read_table(spark, folder, "documents"), TEMPLATES).select(
        "doc_id",
        "n_words",
        F.size(positions).cast("bigint").alias("n_base"),
        F.array_min(positions).alias("first_word"),
        F.array_max(positions).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def _texts(spark: SparkSession, folder: Path) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    turns = (turn for batch in batches for turn in batch.to_pylist())
    digests = (
        (key, *_digest_turns(group))
        for key, group in groupby(turns, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _CHAT_DIGEST))


def _digest_turns(turns: Iterable[dict]) -> tuple[int, str, int, str, int, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_tokens = 0
    for turn in turns:
        turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
        loss_hash.update(turn["loss_text"].encode())
        n_turns += 1
        loss_chars += len(turn["loss_text"])
        formatted_chars += turn["formatted_chars"]
        n_tokens += turn["n_tokens"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_tokens,
    )
