"""A document quality classifier: logistic regression on hashed word n-grams, trained by FTRL.

The features are the unigrams and bigrams of a text's lowercased words, and of their *shapes*
(case, final punctuation, length, and whether the word repeats the previous one). Shapes help a
small training set generalise to unseen words and languages. Training runs FTRL-Proximal
(McMahan et al., "Ad click prediction: a view from the trenches", 2013) on shards in parallel,
and Spark averages their states after each epoch. Scoring is a sparse dot product with the broadcast
weights, and needs no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.support.arrays import (
    counts_to_offsets,
    counts_to_group_ids,
    run_start_mask,
)
from forecourt.llm.support.documents import restore_rows
from forecourt.llm.support.hashing import mix64, rolling_hashes
from forecourt.llm.support.texts import (
    TextBuffer,
    Words,
    apply_to_texts,
    iter_text_chunks,
)
from forecourt.storage.scratch import Workspace

NGRAM_WIDTHS = (1, 2)

# Limits the broadcast of labelled ids to roughly 100 MB.
MAX_EXAMPLES_LIMIT = 2_000_000


def _byte_shape(byte: int) -> int:
    """Map lowercase and non-ASCII bytes to "a", uppercase to "A" and digits to "0"; keep others."""
    char = chr(byte)
    if byte > 127 or char.islower():
        return ord("a")
    return ord("A") if char.isupper() else ord("0") if char.isdigit() else byte


_BYTE_SHAPES = np.array([_byte_shape(byte) for byte in range(256)])


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the quality model.

    Attributes:
        max_examples: Maximum number of labelled documents to use, sampled by a hash of their id.
        hash_bits: The model has ``2 ** hash_bits`` weights, regardless of corpus size.
        alpha, beta: A weight's learning rate is ``alpha / (beta + sqrt(squared gradients))``.
        l1, l2: Regularisation strengths; ``l1`` keeps the weights of rare n-grams at exactly 0.
        shard_examples: Approximate number of examples per task.
        epochs: Number of training rounds; shard states are averaged after each.
        steps: Minimum number of updates per shard and epoch, rounded up to full passes.
    """

    max_examples: int = 40_000
    hash_bits: int = 20
    alpha: float = 1.0
    beta: float = 0.2
    l1: float = 0.05
    l2: float = 0.01
    shard_examples: int = 2_500
    epochs: int = 2
    steps: int = 4_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.max_examples <= MAX_EXAMPLES_LIMIT
            or not 1 <= self.hash_bits <= 24
        ):
            raise ValueError(
                f"Use 1 to {MAX_EXAMPLES_LIMIT} examples and 1 to 24 hash bits"
            )

    def weights(self, linear: np.ndarray, squared_grads: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights, which minimise the regularised cumulative loss."""
        thresholded = linear - np.clip(linear, -self.l1, self.l1)
        return -thresholded / (
            (self.beta + np.sqrt(squared_grads)) / self.alpha + self.l2
        )


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A trained classifier with one weight per hash bucket. The bucket count is a power of two."""

    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column with the predicted probability of label 1.

        The score depends only on the full ``text``. Null text is treated as an empty string.
        """
        return docs.withColumn("score", self._probability(docs.sparkSession))

    def keep(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter ``docs`` to rows that score at least ``threshold``, leaving them unchanged."""
        score = self._probability(docs.sparkSession)
        scored = docs.select(F.struct("*").alias("row"), score.alias("score"))
        return restore_rows(scored.filter(F.col("score") >= threshold))

    def _probability(self, spark: SparkSession) -> Column:
        weights = spark.sparkContext.broadcast(self.weights)
        hash_bits = len(self.weights).bit_length() - 1

        def predict_proba(texts: TextBuffer) -> pa.Array:
            text_indices, buckets, values = extract_hashed_features(texts, hash_bits)
            margins = np.bincount(
                text_indices, weights.value[buckets] * values, len(texts)
            )
            return pa.array(0.5 + 0.5 * np.tanh(margins / 2))

        return apply_to_texts(predict_proba, "double", F.col("text"))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> QualityModel:
    """Fit a model to the texts of ``docs`` whose ``doc_id`` is labelled 0 or 1 in ``label_col``.

    Other labels and null ids are ignored, and multiple labels for an id are averaged. Rows are
    deduplicated by id, keeping the lexicographically greatest text. With no training examples,
    every score is 0.5. The model does not depend on how the inputs are partitioned.
    """
    state = np.zeros((2, 1 << training.hash_bits))
    with Workspace(docs.sparkSession) as workspace:
        sampled_labels = workspace.store(
            labels.filter(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1))
            .groupBy("doc_id")
            .agg(F.avg(label_col).alias("label"))
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(training.max_examples)
        )
        texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
        examples = workspace.store(
            texts.join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.max("text").alias("text"))
        )
        n_shards = math.ceil(examples.count() / training.shard_examples)
        for epoch in range(training.epochs if n_shards else 0):
            state += _compute_mean_update(examples, n_shards, state, training, epoch)
    return QualityModel(training.weights(*state))


def extract_hashed_features(
    texts: TextBuffer, hash_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as (text index, hash bucket, value) arrays, sorted by text index.

    An n-gram's value is the square root of its frequency per word, so vectors have a similar norm
    regardless of text length. The intercept and a one-hot log-length feature have value 1.
    """
    words = Words(texts)
    hashes = words.hashes(lower=True)
    text_indices = counts_to_group_ids(words.counts)
    keys, bucket_mask = [], (1 << hash_bits) - 1
    for tokens in (
        hashes,
        _hash_word_shapes(texts, words, ~run_start_mask(text_indices, hashes)),
    ):
        for width in NGRAM_WIDTHS:
            buckets = rolling_hashes(tokens, width) >> (64 - hash_bits) & bucket_mask
            start_text = text_indices[: len(buckets)]
            keys.append(
                (start_text << hash_bits | buckets)[
                    start_text == text_indices[width - 1 :]
                ]
            )

    sizes = np.maximum(words.counts, 1)
    log_lengths = 1 + np.log2(1 + words.counts).astype(np.int64)
    base_keys = np.arange(len(texts)) << hash_bits
    keys += [
        np.repeat(base_keys, sizes),
        np.repeat(base_keys | log_lengths & bucket_mask, sizes),
    ]

    key_dtype = np.min_scalar_type(len(texts) << hash_bits)
    keys = np.sort(np.concatenate(keys, dtype=key_dtype, casting="unsafe"))
    run_starts = np.flatnonzero(run_start_mask(keys))
    counts = np.diff(run_starts, append=len(keys))
    keys = keys[run_starts].astype(np.int64)
    return (
        keys >> hash_bits,
        keys & bucket_mask,
        np.sqrt(counts / sizes[keys >> hash_bits]),
    )


def apply_ftrl_update(
    state: np.ndarray,
    buckets: np.ndarray,
    values: np.ndarray,
    label: float,
    training: TrainingConfig,
) -> None:
    """Apply one FTRL-Proximal update to ``state`` in place.

    The two rows of ``state`` accumulate the adjusted gradients and the squared gradients.
    """
    linear = state[0][buckets]
    squared_grads = state[1][buckets]
    weights = training.weights(linear, squared_grads)
    gradient = (0.5 + 0.5 * math.tanh((weights * values).sum() / 2) - label) * values
    new_squared_grads = squared_grads + gradient**2
    sigma = (np.sqrt(new_squared_grads) - np.sqrt(squared_grads)) / training.alpha
    state[0][buckets], state[1][buckets] = (
        linear + gradient - sigma * weights,
        new_squared_grads,
    )


def _hash_word_shapes(
    texts: TextBuffer, words: Words, is_repeat: np.ndarray
) -> np.ndarray:
    data = texts.data()
    lengths = words.ends - words.starts
    first = _BYTE_SHAPES[data[words.starts]]
    last = _BYTE_SHAPES[data[words.ends - 1]]
    return mix64(
        first << 24 | last << 16 | np.minimum(lengths >> 2, 5) << 8 | is_repeat
    )


def _compute_mean_update(
    examples: DataFrame,
    n_shards: int,
    state: np.ndarray,
    training: TrainingConfig,
    epoch: int,
) -> np.ndarray:
    """Train each shard for one epoch starting from ``state``, and return the mean state delta."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard, vectors = shard.sort_by("doc_id"), []
        for texts, _ in iter_text_chunks(shard.to_batches()):
            text_indices, buckets, values = extract_hashed_features(
                texts, training.hash_bits
            )
            offsets = counts_to_offsets(np.bincount(text_indices))[1:-1]
            features = np.split(buckets.astype(np.int32), offsets), np.split(
                values.astype("f4"), offsets
            )
            vectors += zip(*features, strict=True)

        local_state = broadcast_state.value.copy()
        labels = shard["label"].to_pylist()
        rng = np.random.default_rng(epoch)
        for _ in range(math.ceil(training.steps / len(vectors))):
            for i in rng.permutation(len(vectors)):
                apply_ftrl_update(local_state, *vectors[i], labels[i], training)
        local_state -= broadcast_state.value
        changed = np.flatnonzero(local_state[1])
        return pa.table(
            {
                "slot": changed,
                "linear": local_state[0][changed],
                "squares": local_state[1][changed],
            }
        )

    # Sum in fixed point for reproducibility: floating-point sums depend on the order of addition.
    scale = 2.0**30
    sums = (
        examples.withColumn("shard", F.pmod(F.hash("doc_id"), F.lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(train_shard, "slot bigint, linear double, squares double")
        .groupBy("slot")
        .agg(
            *(
                F.sum((F.col(name) * scale).cast("bigint"))
                for name in ("linear", "squares")
            )
        )
        .toArrow()
    )
    broadcast_state.unpersist()
    buckets, *totals = (column.to_numpy() for column in sums.columns)
    delta = np.zeros_like(state)
    delta[:, buckets] = np.stack(totals) / (scale * n_shards)
    return delta
