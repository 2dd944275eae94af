"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Every
stage except the last preserves the columns of ``docs``. This script is part of :mod:`forecourt.llm`.

    spark-submit corpus_pipeline.py <tables directory> <output directory>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.decontamination import drop_contaminated
from forecourt.llm.jaccard import drop_near_duplicates
from forecourt.llm.mixing import mix_documents
from forecourt.llm.queries import MIX, QUALITY_THRESHOLD, fit_quality_model, read_table
from forecourt.llm.suffix_dedup import remove_repeated_bytes
from forecourt.session import build_session
from forecourt.storage.scratch import Workspace


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as empty."""
    return fit_quality_model(spark, sf_dir).keep(docs, QUALITY_THRESHOLD)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, by smallest id. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every substring of 100 bytes or more that occurs earlier in the corpus.

    All rows are kept, even if their text becomes empty, and ``n_chars`` is recomputed for modified
    rows. Rows with nothing removed, such as those with null text, are unchanged.
    """
    deduped_df = remove_repeated_bytes(
        docs.select("doc_id", "text", F.struct("*").alias("original"))
    )
    updated_row = F.col("original").withField("text", F.col("kept"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("kept").cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(F.col("n_removed") > 0, updated_row).otherwise(F.col("original"))
    return deduped_df.select(row.alias("row")).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with benchmark text. Null text never matches."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the source weights; ``copy`` counts repeats.

    A null source is treated as its own source. Documents with no words are excluded.
    """
    return mix_documents(docs, MIX)


STAGES = [
    ("quality_classifier", keep_quality),
    ("ngram_jaccard_join", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *earlier_stages, (_, last_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in earlier_stages:
            previous_docs, docs = docs, workspace.store(stage(spark, docs, sf_dir))
            workspace.release(previous_docs)
        return workspace.keep(last_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix, as Parquet")
    arguments = parser.parse_args()
    run(build_session("corpus_pipeline"), arguments.tables).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
