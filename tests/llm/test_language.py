"""Tests for language identification: exact inference, held-out accuracy and code-switched text."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from larder.llm.crf import forward_backward
from larder.llm.language import fit_language_model
from tests.llm.made_up import SYLLABLES, generate_text, with_conflicting_columns

LABELED_TEXT_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(frame):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 80, lang), lang) for lang in SYLLABLES for _ in range(30)
    ]
    rows += [
        rows[0],
        rows[0],
        (None, "aa"),
        ("", "bb"),
        ("123", "digits"),
        (generate_text(rng, 50), None),
    ]
    return fit_language_model(
        with_conflicting_columns(frame(LABELED_TEXT_SCHEMA, rows))
    )


@pytest.fixture(scope="module")
def identify(frame, model):
    def predict(texts, model=model):
        predictions_df = frame("place int, text string", enumerate(texts)).select(
            "place", model.identify("text")
        )
        return [prediction for _, prediction in sorted(predictions_df.collect())]

    return predict


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 5, 3])
    scores = rng.normal(0, 2, (3, lengths.sum()))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for positions in np.split(np.arange(lengths.sum()), np.cumsum(lengths)[:-1]):
        paths = [list(path) for path in product(range(3), repeat=len(positions))]
        weights = np.exp(
            [
                scores[path, positions].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[path, positions] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability

    for actual, expected in zip(
        forward_backward(scores, lengths, transitions), (marginals, transition_counts)
    ):
        np.testing.assert_allclose(actual, expected)


@pytest.mark.parametrize("evidence", [0.01, 3.0])
def test_long_chain_marginals_match_sequential_message_passing(evidence):
    rng = np.random.default_rng(3)
    lengths = np.array([700, 0, 1, 32, 33, 250, 0])
    scores = rng.normal(0, evidence, (3, lengths.sum()))
    transitions = rng.normal(size=(3, 3)) + 7 * np.eye(3)
    transition_weights = np.exp(transitions)
    expected = []
    for chain in np.split(np.exp(scores).T, np.cumsum(lengths)[:-1]):
        forward, backward = chain.copy(), np.ones_like(chain)
        for step in range(1, len(chain)):
            forward[step] *= (
                forward[step - 1] @ transition_weights / forward[step - 1].sum()
            )
            backward[-step - 1] = (
                transition_weights
                @ (chain[-step] * backward[-step])
                / backward[-step].sum()
            )
        expected += [weights / weights.sum() for weights in forward * backward]
    np.testing.assert_allclose(
        forward_backward(scores, lengths, transitions)[0].T, expected
    )


def test_evidence_propagates_to_chain_end_but_not_across_chains():
    scores = np.zeros((2, 1010))
    scores[1, 0] = 10
    marginals, _ = forward_backward(scores, np.array([1000, 10]), 12 * np.eye(2))
    assert marginals[1, 999] > 0.99 and marginals[1, 1000] == pytest.approx(0.5)


def test_identifies_language_of_short_unseen_texts(model, identify):
    rng = random.Random(2)
    languages = list(SYLLABLES) * 40
    predictions = identify([generate_text(rng, 4, lang).title() for lang in languages])
    assert model.languages == tuple(SYLLABLES)
    assert [prediction.lang for prediction in predictions] == languages


def test_learned_transitions_favor_same_language(model):
    assert model.transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_detects_code_switching_at_word_boundaries(identify):
    text = "😀 theron aning stly whou, scheinung achkeit pfge: рако лину eding therst only."
    (prediction,) = identify([text])
    assert (prediction.lang, prediction.score) == (
        "aa",
        pytest.approx(7 / 12, abs=0.02),
    )
    assert [(text[start:end], lang) for start, end, lang in prediction.spans] == [
        ("theron aning stly whou", "aa"),
        ("scheinung achkeit pfge", "bb"),
        ("рако лину", "cc"),
        ("eding therst only", "aa"),
    ]


def test_classifies_long_text_without_truncation(identify):
    prefix = "theron " * 50_000
    suffix = "scheinung " * 75_000
    prediction, single_word_prediction = identify([prefix + suffix, "sch" * 200_000])
    assert (prediction.lang, prediction.score) == ("bb", pytest.approx(0.6, abs=0.01))
    assert prediction.spans == [
        (0, len(prefix) - 1, "aa"),
        (len(prefix), len(prefix + suffix) - 1, "bb"),
    ]
    assert single_word_prediction.lang == "bb"


def test_texts_without_letters_are_undetermined_and_duplicates_get_same_prediction(
    identify,
):
    *no_letters, unseen, duplicate = identify(
        [None, "", " \n", "12 + 3 = ½ 😀", "漢字", "漢字"]
    )
    assert no_letters == [("und", 0.0, [])] * 4
    assert unseen == duplicate and unseen.lang in SYLLABLES
    assert identify([]) == []


def test_tie_selects_first_language_and_empty_training_set_predicts_undetermined(
    frame, identify
):
    untrained = fit_language_model(
        frame(LABELED_TEXT_SCHEMA, [("one", "zz"), ("two", "yy")]), steps_per_language=0
    )
    assert identify(["word"], untrained) == [("yy", 0.5, [(0, 4, "yy")])]
    assert identify(["word"], fit_language_model(frame(LABELED_TEXT_SCHEMA, []))) == [
        ("und", 0.0, [])
    ]
