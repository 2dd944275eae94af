"""Shared classifier logic: training on count-weighted rows, with fallbacks for too little data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from forecourt.storage.scratch import checkpoint


@dataclass(frozen=True)
class Classifier:
    """A trained model and its classes. ``model`` is ``None`` with fewer than two classes."""

    classes: Sequence[Any]
    label_type: DataType
    encoder: Transformer
    model: Transformer | None

    @classmethod
    def train(
        cls,
        train_df: DataFrame,
        label_col: str,
        label_values: Sequence[Any],
        encoder: Transformer,
        estimator: Estimator,
    ) -> Classifier:
        """Fit ``label_col`` on the other columns, which ``encoder`` turns into ``features``.

        ``label_values`` lists every possible label. For an unbounded label set, see
        :mod:`forecourt.models.naive_bayes`.

        Duplicate rows are first aggregated into counts, so the estimator iterates over one weighted
        row per distinct example instead of the full history, and in a deterministic order.
        """
        weighted = train_df.groupBy(*train_df.columns).agg(F.count("*").alias("weight"))
        weighted = checkpoint(weighted.sortWithinPartitions(*train_df.columns))
        observed_labels = weighted.filter(F.col(label_col).isin(*label_values)).agg(
            F.collect_set(label_col)
        )
        classes = sorted(observed_labels.first()[0])

        model = None
        if len(classes) > 1:
            label_index = (F.array_position(F.lit(classes), F.col(label_col)) - 1).cast(
                "double"
            )
            encoded = encoder.transform(weighted).select(
                "features", "weight", label_index.alias("label")
            )
            model = estimator.fit(encoded, {estimator.weightCol: "weight"})
        return cls(classes, train_df.schema[label_col].dataType, encoder, model)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the most likely class as ``output_col``; null if there was no training data."""
        if self.model is None:
            only_class = self.classes[0] if self.classes else None
            return df.withColumn(output_col, F.lit(only_class).cast(self.label_type))
        return self._score(
            df, output_col, F.get(F.lit(self.classes), F.col("prediction").cast("int"))
        )

    def probability(self, df: DataFrame, output_col: str, of: Any) -> DataFrame:
        """Add the probability of class ``of`` as ``output_col``; 0 if unseen in training."""
        if self.model is None or of not in self.classes:
            return df.withColumn(output_col, F.lit(float(of in self.classes)))
        return self._score(
            df, output_col, vector_to_array("probability")[self.classes.index(of)]
        )

    def _score(self, df: DataFrame, output_col: str, output_expr: Column) -> DataFrame:
        scored = self.model.transform(self.encoder.transform(df))
        return scored.select(*df.columns, output_expr.alias(output_col))
