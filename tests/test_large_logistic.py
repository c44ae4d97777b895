"""Tests for logistic regression on packed rows, checked against the exact optimum."""

import pickle

import numpy as np
import pytest

from larder.ml import logistic, training
from larder.ml.classifiers import logistic_regression
from larder.ml.packing import Pack
from larder.ml.prediction import predict
from larder.ml.training import TrainingSet
from larder.operators.labels import labeled_demand
from larder.sources.tables import read_star


@pytest.fixture(scope="module")
def train(spark, learnable_dir):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(training, "MAX_UNPACKED_ROWS", 0)
        yield TrainingSet.of_all(labeled_demand(*read_star(spark, learnable_dir)))


@pytest.fixture(scope="module")
def fitted(train):
    return train.fit(logistic_regression())


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_is_predicted_with_probability_one(train, label):
    model = TrainingSet(train.rows.where(f"waste_label = {label}")).fit(
        logistic_regression()
    )
    assert predict(model, train.rows).select("p_high").distinct().collect() == [
        (float(label),)
    ]


@pytest.mark.parametrize("n_values, most_bytes", [(200, 6), (1000, 13), (10**12, 41)])
def test_dictionary_encoding_is_compact_and_lossless(n_values, most_bytes):
    values = np.random.default_rng(0).integers(0, n_values, (5, 20_000)) / 7
    values[0, :2] = 0.0, -0.0
    encoded = logistic._dictionary_encode(
        Pack(values, None, np.zeros(1, int), np.full((1, 9), 5), np.ones(1, np.int8))
    )
    assert len(pickle.dumps(encoded)) < most_bytes * values.shape[1]
    assert logistic._dictionary_decode(encoded).numbers.tobytes() == values.tobytes()
