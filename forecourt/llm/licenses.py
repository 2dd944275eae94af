"""Detect license text by diagonal voting, using only DataFrame expressions.

Document word k-grams are joined to template k-grams by hash. A hit at document position p and
template position t votes for the diagonal p - t. An exact match puts all its votes on one diagonal,
and each inserted or deleted word shifts the remaining votes to an adjacent one. Nearby diagonals
are therefore merged into spans, which are verified by their coverage of the template. Only the hits
are shuffled, never the document text.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.llm.license_templates import TEMPLATES, LicenseTemplate
from forecourt.llm.support.documents import KEY, key_columns
from forecourt.operators.joins import skew_join
from forecourt.storage.scratch import materialise

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Above this many template k-grams, use a shuffle join instead of a broadcast join.
MAX_BROADCAST_NGRAMS = 1_000_000

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    k: int = 3,
    max_gap: int = 4,
) -> DataFrame:
    """Search the full text of ``docs`` (``doc_id``, ``text``) for the license ``templates``.

    Only A to Z are lowercased, and text is split on non-alphanumeric ASCII characters. ``k`` is
    capped at the shortest template's length. Diagonals up to ``max_gap`` apart are merged, which
    tolerates that many inserted or deleted words at any one position.

    Returns ``doc_id``, ``n_words`` and ``matches`` for each row, with matches sorted by position.
    Each match has ``first_word`` and ``last_word`` (zero-based), ``template`` (its index),
    ``label``, ``score`` (0 to 1) and ``exact_starts``, the start positions of exact template
    occurrences within the match.

    A null text has no words. Ids may be null or duplicated, duplicate rows get identical results,
    other columns are ignored, and empty input produces empty output.
    """
    template_words = [
        re.findall(WORD_PATTERN, template.text.translate(_LOWER_CASE))
        for template in templates
    ]
    if k < 1 or not template_words or not all(template_words):
        raise ValueError(
            "Give a positive k and at least one template, each with a word"
        )
    k = min(k, *map(len, template_words))

    hits = materialise(
        _find_ngram_hits(
            docs,
            _build_template_ngrams(docs.sparkSession, templates, template_words, k),
            k,
        )
    )
    spans = _verify_spans(_collect_diagonal_votes(hits), k, max_gap)
    match = F.struct(
        "first_word", "last_word", "template", "label", "score", "exact_starts"
    )
    doc_matches = spans.groupBy(*KEY).agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )
    doc_rows = hits.filter("position = 0").select(*KEY, "doc_id", "n_words")
    return skew_join(doc_rows, doc_matches, *KEY, how="left").select(
        "doc_id", "n_words", F.coalesce("matches", F.array()).alias("matches")
    )


def _build_template_ngrams(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    template_words: list[list[str]],
    k: int,
) -> DataFrame:
    """Build a lookup table from ``gram_hash`` to its occurrences (``places``) in the templates."""
    rows = [
        (
            template_id,
            template.label,
            float(template.min_score),
            len(words),
            pos,
            words[pos : pos + k],
        )
        for template_id, (template, words) in enumerate(
            zip(templates, template_words, strict=True)
        )
        for pos in range(len(words) - k + 1)
    ]
    schema = "template int, label string, min_score double, length int, at int, words array<string>"
    ngrams = (
        spark.createDataFrame(rows, schema)
        .groupBy(
            F.xxhash64(*(F.col("words")[index] for index in range(k))).alias(
                "gram_hash"
            )
        )
        .agg(F.collect_list(F.struct("*")).alias("places"))
    )
    return F.broadcast(ngrams) if len(rows) <= MAX_BROADCAST_NGRAMS else ngrams


def _find_ngram_hits(docs: DataFrame, template_ngrams: DataFrame, k: int) -> DataFrame:
    """Return the k-grams whose hash occurs in a template, plus position 0 of every input row."""
    lowercase_text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(
        F.coalesce(lowercase_text, F.lit("")), F.lit(WORD_PATTERN), 0
    )
    shifted = [
        F.slice("words", 1 + offset, F.size("words")).alias(f"w{offset}")
        for offset in range(k)
    ]
    ngram_cols = [F.col(f"gram.w{offset}") for offset in range(k)]
    return (
        docs.select(*key_columns(), "doc_id", words.alias("words"))
        .withColumn("n_words", F.size("words").cast("bigint"))
        .select(
            "*", F.posexplode_outer(F.arrays_zip(*shifted)).alias("position", "gram")
        )
        .withColumns(
            {"position": F.zeroifnull("position"), "gram_hash": F.xxhash64(*ngram_cols)}
        )
        .join(template_ngrams, "gram_hash", "left")
        .filter("places IS NOT NULL OR position = 0")
        .select(
            *KEY,
            "doc_id",
            "n_words",
            "position",
            "places",
            F.array(*ngram_cols).alias("gram"),
        )
    )


def _collect_diagonal_votes(hits: DataFrame) -> DataFrame:
    """Collect matched template positions per document, template and diagonal.

    The words themselves are compared to rule out hash collisions.
    """
    return (
        hits.select(*KEY, "position", "gram", F.inline("places"))
        .filter("gram = words")
        .withColumn("diagonal", (F.col("position") - F.col("at")).cast("bigint"))
        .groupBy(*KEY, "template", "label", "min_score", "length", "diagonal")
        .agg(F.collect_set("at").alias("voters"))
    )


def _verify_spans(votes: DataFrame, k: int, max_gap: int) -> DataFrame:
    """Merge nearby diagonals into spans, and keep those that reach their template's ``min_score``.

    A span containing an exact match (all template k-grams on one diagonal) scores 1. Any other span
    scores ``covered template words / (max(template length, span length) + 1)``.
    """
    diagonal = F.col("diagonal")
    diagonal_window = Window.partitionBy(*KEY, "template").orderBy("diagonal")
    is_span_start = F.coalesce(
        diagonal - F.lag("diagonal").over(diagonal_window) > max_gap, F.lit(True)
    )
    is_exact_match = F.size("voters") == F.col("length") - k + 1
    spans = (
        votes.withColumn("opens_span", is_span_start.cast("int"))
        .withColumn("span", F.sum("opens_span").over(diagonal_window))
        .groupBy(*KEY, "template", "label", "min_score", "length", "span")
        .agg(
            F.min(diagonal + F.array_min("voters")).alias("first_word"),
            F.max(diagonal + F.array_max("voters") + k - 1).alias("last_word"),
            F.flatten(F.collect_set("voters")).alias("voters"),
            F.sort_array(F.collect_list(F.when(is_exact_match, diagonal))).alias(
                "exact_starts"
            ),
        )
    )
    max_length = F.greatest("length", F.col("last_word") - F.col("first_word") + 1)
    score = F.when(F.size("exact_starts") > 0, 1.0).otherwise(
        _count_covered_words(k) / (max_length + 1)
    )
    return spans.withColumn("score", score).filter("score >= min_score")


def _count_covered_words(k: int) -> Column:
    covered_positions = F.flatten(
        F.transform("voters", lambda pos: F.sequence(pos, pos + k - 1))
    )
    return F.size(F.array_distinct(covered_positions))
