"""Tests for the quality classifier: gradients, held-out accuracy, attention weights and training data sampling."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, lpad, repeat, when

from larder.llm.gated_attention import AttentionNetwork
from larder.llm.quality import PASSAGE_CHARS, fit_quality_model, filter_by_quality
from larder.llm.training_sample import bounded_sample
from tests.comparison import to_sorted_rows
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    generate_text,
    with_conflicting_columns,
)

TEXTS = "doc_id long, text string"
LABELS = "doc_id long, quality int"


def generate_spam(rng: random.Random) -> str:
    """Generate deliberately corrupted synthetic text."""
    return rng.choice(
        [
            generate_text(rng, 40).replace(" ", "$$$ "),
            generate_text(rng, 50).upper(),
            "buynow " * 50,
        ]
    )


def generate_partly_corrupted_text(rng: random.Random) -> str:
    """Generate mostly clean text with one corrupted passage."""
    return " ".join(
        [
            generate_text(rng, rng.randrange(300)),
            generate_spam(rng),
            generate_text(rng, rng.randrange(300)),
        ]
    )


@pytest.fixture(scope="module")
def model(frame):
    rng = random.Random(1)
    docs = [
        (
            n,
            (
                generate_text(rng, rng.randrange(5, 600))
                if n % 3
                else generate_partly_corrupted_text(rng)
            ),
        )
        for n in range(300)
    ]
    docs += [(None, "no id"), (300, None), (301, ""), docs[1], docs[1]]
    labels = [(n, int(n % 3 > 0)) for n in range(300)] + [
        (1, 1),
        (None, 0),
        (300, None),
        (301, 7),
        (999, 0),
    ]
    return fit_quality_model(
        with_conflicting_columns(frame(TEXTS, docs)),
        with_conflicting_columns(frame(LABELS, labels)),
    )


def test_cross_entropy_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = AttentionNetwork(
        *(rng.normal(0, 0.4, layer.shape) for layer in AttentionNetwork.random(5, rng))
    )
    bags = [rng.normal(size=(size, 5)) for size in (1, 4, 2)]
    labels = np.array([1, 0, 1])

    def compute_loss() -> float:
        pooled = [
            weights @ encodings / weights.sum()
            for encodings, weights in map(network.attend, bags)
        ]
        probabilities = network.probability(np.array(pooled))
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for layer, gradient in zip(network, network.gradient(bags, labels)):
        perturbation = rng.normal(0, 1e-7, layer.shape)
        baseline_loss = compute_loss()
        layer += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        layer -= perturbation


def test_detects_single_corrupted_passage_in_unseen_documents(frame, model):
    rng = random.Random(2)
    docs_df = frame(
        TEXTS,
        [
            (
                n,
                (
                    generate_text(rng, 300)
                    if n % 2
                    else generate_partly_corrupted_text(rng)
                ),
            )
            for n in range(200)
        ],
    )
    scores = to_sorted_rows(docs_df.select("doc_id", model.score("text")))
    assert np.mean([(score >= 0.7) == doc_id % 2 for doc_id, score in scores]) >= 0.95


def test_corrupted_passage_has_highest_attention_weight(model):
    clean_text = generate_text(random.Random(3), 1000)
    text = (
        clean_text[: 5 * PASSAGE_CHARS]
        + clean_text[-PASSAGE_CHARS:].upper()
        + clean_text[: 4 * PASSAGE_CHARS - 1]
    )
    weights = model.passage_weights(text)
    assert len(weights) == 10 and weights.sum() == pytest.approx(1)
    assert weights[5] > 0.5


def test_edge_case_scores_depend_only_on_text(frame, model):
    clean_text = generate_text(random.Random(4), 100_000)
    texts = [
        None,
        "",
        " ",
        "😀",
        clean_text,
        clean_text,
        clean_text + clean_text[:200_000].upper(),
    ]
    docs_df = frame(TEXTS, enumerate(texts)).repartition(3)
    null, empty, space, emoji, long, duplicate, corrupted_suffix = (
        score
        for _, score in to_sorted_rows(docs_df.select("doc_id", model.score("text")))
    )
    assert (
        null == empty and 0 <= min(empty, space, emoji) <= max(empty, space, emoji) <= 1
    )
    assert long == duplicate > 0.7 > corrupted_suffix


def test_filter_preserves_columns_and_duplicate_rows(frame, model):
    rng = random.Random(5)
    clean_row = (None, generate_text(rng, 200))
    docs_df = with_conflicting_columns(
        frame(TEXTS, [clean_row, clean_row, (1, generate_spam(rng))])
    )
    assert (
        to_sorted_rows(filter_by_quality(docs_df, model))
        == [(*clean_row, *CONFLICTING_COLUMN_NAMES)] * 2
    )
    assert filter_by_quality(docs_df.limit(0), model).isEmpty()


def test_score_defaults_to_half_without_labels_and_threshold_is_inclusive(frame):
    docs_df = frame(TEXTS, [(1, "text"), (2, None)])
    model = fit_quality_model(docs_df, frame(LABELS, []))
    assert to_sorted_rows(docs_df.select(model.score("text"))) == [(0.5,), (0.5,)]
    assert filter_by_quality(docs_df, model, min_score=0.5).count() == 2


def test_sample_respects_limits_keeps_rare_label_and_ignores_partitioning(spark):
    label = when(col("id") < 3, "rare").when(col("id") > 9, "common")
    text = when(col("id") == 0, repeat(lit("x"), 5000)).otherwise(
        lpad(col("id").cast("string"), 10, "0")
    )
    df = spark.range(5000).select(label.alias("label"), text.alias("text"))

    sample = bounded_sample(df, max_rows=100, max_bytes=2000, seed=1)
    assert [example.label for example in sample] == ["common"] * 50 + ["rare"] * 2
    assert sum(example.weight for example in sample) == pytest.approx(4993)
    assert sample == bounded_sample(
        df.repartition(5), max_rows=100, max_bytes=2000, seed=1
    )
    assert len(bounded_sample(df, max_rows=100, max_bytes=200, seed=1)) == 12
