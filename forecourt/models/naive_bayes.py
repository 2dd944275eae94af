"""Naive Bayes text classifier, stored in DataFrames so it scales to any number of classes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import skew_join
from forecourt.storage.scratch import materialise


@dataclass(frozen=True)
class NaiveBayes:
    """A multinomial Naive Bayes model with Laplace (add-one) smoothing.

    Attributes:
        evidence: One row per observed ``word`` and ``label`` pair. ``unseen`` is the log-likelihood
            of a word never observed in the class, ``gain`` is this word's log-likelihood minus
            ``unseen``, and ``prior`` is the class's log prior.
        commonest: The majority class, or ``None`` if there was no training data.
    """

    evidence: DataFrame
    commonest: str | None

    @classmethod
    def train(cls, train_df: DataFrame) -> NaiveBayes:
        """Fit the model on rows with a string ``label`` and an array of distinct ``words``."""
        class_stats = train_df.groupBy("label").agg(
            F.count("*").alias("examples"), F.sum(F.size("words")).alias("length")
        )
        word_counts = train_df.select(
            "label", F.explode("words").alias("word")
        ).groupBy("word", "label")
        word_counts = materialise(word_counts.count())
        vocab_size = word_counts.select("word").distinct().count()
        evidence = skew_join(word_counts, class_stats, "label").select(
            "word",
            "label",
            F.log1p("count").alias("gain"),
            (-F.log(F.col("length") + vocab_size)).alias("unseen"),
            F.log("examples").alias("prior"),
        )
        majority_class = class_stats.agg(
            F.min_by("label", F.struct(-F.col("examples"), "label"))
        ).first()[0]
        return cls(evidence, majority_class)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the most likely class among those observed with any of the row's ``words``.

        Rows with no in-vocabulary words get the majority class. Identical word lists are scored
        only once.
        """
        tokens = df.select("words").distinct().withColumn("word", F.explode("words"))
        # Decimal sums are order-independent, so ties are deterministic across runs.
        total_gain = F.sum(F.col("gain").cast("decimal(18, 9)")).alias("gain")
        in_vocab = skew_join(tokens, self.evidence.select("word").distinct(), "word")
        in_vocab = in_vocab.groupBy("words").agg(F.collect_list("word").alias("known"))
        tokens_to_score = in_vocab.select(
            "words", F.size("known").alias("n"), F.explode("known").alias("word")
        )
        predictions = (
            skew_join(tokens_to_score, self.evidence, "word")
            .groupBy("words", "label", F.expr("prior + n * unseen AS base"))
            .agg(total_gain)
            .groupBy("words")
            .agg(
                F.min_by("label", F.struct(F.expr("-(base + gain)"), "label")).alias(
                    output_col
                )
            )
        )
        label_or_default = F.coalesce(output_col, F.lit(self.commonest))
        return skew_join(df, predictions, "words", how="left").withColumn(
            output_col, label_or_default
        )
