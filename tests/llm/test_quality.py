import math
import random

import numpy as np
import pytest

from forecourt.llm.quality import (
    TrainingConfig,
    apply_ftrl_update,
    extract_hashed_features,
    train_quality_model,
)
from forecourt.llm.support.texts import TextBuffer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_extra_columns,
    generate_words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
FAST_TRAINING_CONFIG = TrainingConfig(hash_bits=16, shard_examples=60, steps=300)


def generate_example_text(rng, is_good):
    """Generate synthetic text, corrupted in one of three ways unless ``is_good`` is true."""
    words = generate_words(rng, rng.randint(20, 80))
    corrupted_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:1] * 50),
    ]
    return " ".join(words) if is_good else rng.choice(corrupted_texts)


def test_ftrl_update_matches_published_formulas():
    rng = random.Random(0)
    config = TrainingConfig(alpha=0.5, beta=1.0, l1=0.1, l2=0.2)
    state = np.zeros((2, 6))
    z = [0.0] * 6
    n = [0.0] * 6
    for _ in range(50):
        x, label = {
            index: rng.random() for index in rng.sample(range(6), 3)
        }, rng.randint(0, 1)
        apply_ftrl_update(
            state, np.array(list(x)), np.array(list(x.values())), label, config
        )

        denominator = {i: (1.0 + math.sqrt(n[i])) / 0.5 + 0.2 for i in x}
        w = {
            i: (abs(z[i]) > 0.1) * (math.copysign(0.1, z[i]) - z[i]) / denominator[i]
            for i in x
        }
        error = 1 / (1 + math.exp(-sum(w[i] * x[i] for i in x))) - label
        for i, gradient in ((i, error * x[i]) for i in x):
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.5 * w[i]
            )
            n[i] += gradient**2
    assert state == pytest.approx(np.array([z, n]))


def test_features_are_batch_independent_and_use_full_text():
    def get_features(texts, index):
        doc_indices, feature_indices, values = extract_hashed_features(
            TextBuffer(texts), 20
        )
        return (
            feature_indices[doc_indices == index].tolist(),
            values[doc_indices == index].tolist(),
        )

    assert get_features([b"a b", b"b c", None, b"c"], 1) == get_features([b"b c"], 0)
    assert get_features([b"a " * 400_000 + b"end"], 0) != get_features(
        [b"a " * 400_000 + b"END!"], 0
    )


def test_sharded_model_classifies_unseen_texts(spark):
    rng = random.Random(0)
    corpus = [
        (doc_id, generate_example_text(rng, doc_id % 3 > 0)) for doc_id in range(400)
    ]
    label_rows = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(200)]
    label_rows += [label_rows[0], (None, 1), (1, None), (2, 7), (-5, 0)]
    labels_df = spark.createDataFrame(label_rows, LABELS_SCHEMA)
    edge_case_rows = [(None, text) for text in EDGE_CASE_TEXTS]
    docs_df = make_documents_df(spark, corpus + corpus[:5] + edge_case_rows)

    model = train_quality_model(docs_df, labels_df, training=FAST_TRAINING_CONFIG)
    filtered_rows = model.keep(docs_df, 0.3).collect()
    assert {row.doc_id for row in filtered_rows} - {None} == {
        n for n in range(400) if n % 3
    }
    assert preserves_extra_columns(filtered_rows)
    scores = {row.text: row.score for row in model.score(docs_df).collect()}
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[None] == scores[""]
    )

    retrained = train_quality_model(
        docs_df.repartition(5), labels_df.repartition(2), training=FAST_TRAINING_CONFIG
    )
    assert np.array_equal(model.weights, retrained.weights)


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = make_documents_df(spark, [(1, "some text"), (2, None)])
    model = train_quality_model(
        docs_df, spark.createDataFrame([], LABELS_SCHEMA), training=FAST_TRAINING_CONFIG
    )
    assert [row.score for row in model.score(docs_df).collect()] == [0.5, 0.5]
