"""Issue type classification based on summary text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.text import fold_ascii, leading_date
from forecourt.models.naive_bayes import NaiveBayes
from forecourt.plans.issues import load_issues
from forecourt.settings import EXAMPLE, Settings
from forecourt.sources.tables import Source
from forecourt.storage.scratch import materialise


def tokenize_summary(column: str) -> Column:
    """Return sorted, distinct tokens. Numbers are dropped: they identify cases, not issue types."""
    tokens = F.regexp_extract_all(fold_ascii(column), F.lit(r"\p{L}+|\?"), F.lit(0))
    return F.array_sort(F.array_distinct(tokens))


def issue_type_classifier(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Predict the type of each new or unlabelled issue, training on earlier labelled issues."""
    issues = materialise(
        load_issues(spark, source)
        .groupBy("issue_key")
        .agg(
            F.min("summary").alias("summary"),
            F.min("issue_type").alias("issue_type"),
            F.min(leading_date("created")).alias("reported"),
        )
        .dropna(subset=["issue_key", "summary"])
        .select(
            "issue_key",
            "issue_type",
            "reported",
            tokenize_summary("summary").alias("words"),
        )
    )
    is_before_cutoff = (F.col("reported") < F.lit(settings.training_cutoff)).eqNullSafe(
        True
    )
    is_train = is_before_cutoff & F.isnotnull("issue_type")
    model = NaiveBayes.train(
        issues.filter(is_train).selectExpr("issue_type AS label", "words")
    )
    predictions = model.predict(issues.filter(~is_train), "predicted_type")
    return predictions.select("issue_key", "issue_type", "predicted_type")
