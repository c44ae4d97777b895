"""Logistic regression on large training sets by Newton's method, which takes about ten passes instead of hundreds."""

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame

from larder.ml.array_model import ArrayModel, Arrays
from larder.ml.packing import N_NUMBERS, Encoder, Pack, packed, get_vocabulary
from larder.schemas import LABEL

# The Hessian grows quadratically with the number of feature slots.
MAX_NEWTON_SLOTS = 1024

# Convergence tolerance: stop when the next step's expected relative decrease in the objective falls below this.
_TOLERANCE = 1e-12

# Each iteration allocates about a dozen pack-length arrays, so keep packs small.
_PACK_ROWS = 120_000


class TrainingSummary(NamedTuple):
    """Training statistics, using Spark ML's field names."""

    totalIterations: int


class LogisticModel(ArrayModel):
    """Stores one coefficient per feature slot plus an intercept. Mirrors Spark ML's logistic model accessors."""

    @property
    def coefficients(self) -> DenseVector:
        return DenseVector(self.arrays["weights"][:-1])

    @property
    def intercept(self) -> float:
        return float(self.arrays["weights"][-1])

    @property
    def summary(self) -> TrainingSummary:
        return TrainingSummary(self.settings["n_iterations"])

    def getMaxIter(self) -> int:
        return self.settings["max_iterations"]

    @staticmethod
    def probabilities(
        settings: dict, arrays: Arrays, inputs: Sequence[pa.Array]
    ) -> np.ndarray:
        numeric, slots = Encoder(settings["vocabulary"]).encode(inputs)
        with np.errstate(invalid="ignore", over="ignore"):
            return 1 / (1 + np.exp(-_log_odds(arrays["weights"], numeric, slots)))


def fit_logistic(
    train_df: DataFrame,
    n_rows: int,
    preprocessing: PipelineModel,
    estimator: LogisticRegression,
) -> LogisticModel:
    """Minimise the estimator's objective. Single-class training data yields an infinite intercept, as in Spark ML."""
    vocabulary = get_vocabulary(preprocessing)
    max_iter = estimator.getMaxIter()
    weights = np.zeros(N_NUMBERS + len(vocabulary) + 1)
    n_iterations = 0
    n_positive = train_df.where(train_df[LABEL] == 1).count()
    if 0 < n_positive < n_rows:
        weights[-1] = math.log(n_positive / (n_rows - n_positive))
        penalties = np.append(
            np.full(len(weights) - 1, estimator.getRegParam() * n_rows), 0
        )
        with packed(
            train_df,
            n_rows,
            preprocessing,
            max_rows=_PACK_ROWS,
            cached_as=_dictionary_encode,
        ) as packs:
            weights, n_iterations = _minimise(packs, weights, penalties, max_iter)
    else:
        weights[-1] = math.inf if n_positive else -math.inf
    settings = {
        "vocabulary": vocabulary,
        "n_iterations": n_iterations,
        "max_iterations": max_iter,
    }
    return LogisticModel(settings, {"weights": weights})


def _dictionary_encode(pack: Pack) -> tuple:
    """Return the pack as a tuple, dictionary-encoding each numeric feature where that saves memory."""
    columns = []
    for values in pack.numbers:
        encoded = pc.dictionary_encode(values.view(np.int64))
        dictionary = encoded.dictionary.to_numpy().view(values.dtype)
        codes = encoded.indices.to_numpy().astype(
            np.min_scalar_type(len(dictionary) - 1)
        )
        columns.append(
            (dictionary, codes)
            if dictionary.nbytes + codes.nbytes < values.nbytes
            else (values, None)
        )
    return tuple(pack._replace(numbers=columns))


def _dictionary_decode(fields: tuple) -> Pack:
    """Rebuild a pack from the output of ``_dictionary_encode``."""
    columns, *rest = fields
    return Pack(
        np.stack(
            [
                values if codes is None else values.take(codes)
                for values, codes in columns
            ]
        ),
        *rest,
    )


def _minimise(
    packs: RDD, weights: np.ndarray, penalties: np.ndarray, max_iter: int
) -> tuple[np.ndarray, int]:
    """Run Newton's method and return the best weights and the number of steps attempted.

    Backtracks by halving any step that increases the objective.
    """
    best_objective = math.inf
    step = np.zeros_like(weights)
    for n_steps in range(max_iter + 1):
        candidate = weights - step
        terms_rdd = packs.map(partial(_loss_terms, candidate))
        loss, gradient, hessian = terms_rdd.treeReduce(
            lambda acc, terms: tuple(map(np.add, acc, terms))
        )
        objective = loss + penalties @ candidate**2 / 2
        if objective > best_objective * (1 + _TOLERANCE):
            step = step / 2
            continue
        weights = candidate
        best_objective = objective
        gradient = gradient + penalties * candidate
        step = np.linalg.solve(hessian + np.diag(penalties), gradient)
        if not np.isfinite(step).all():
            raise ValueError(
                "The features are too large for a logistic fit. Standardise them."
            )
        if gradient @ step / 2 <= _TOLERANCE * objective:
            return weights, n_steps
    return weights, max_iter


def _log_odds(
    weights: np.ndarray,
    numeric: np.ndarray,
    slots: np.ndarray,
    repeats: np.ndarray | int = 1,
) -> np.ndarray:
    log_odds = np.repeat(
        np.append(weights[:-1], 0)[slots].sum(axis=1) + weights[-1], repeats
    )
    for weight, values in zip(weights, numeric):
        log_odds += weight * values
    return log_odds


def _loss_terms(
    weights: np.ndarray, fields: tuple
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute a pack's total log-loss, gradient and Hessian."""
    pack = _dictionary_decode(fields)
    dim, run_lengths = len(weights), pack.sizes()
    log_odds = _log_odds(weights, pack.numbers, pack.slots, run_lengths)
    labels = np.repeat(pack.labels, run_lengths)
    log_normaliser = np.logaddexp(0, log_odds)
    residuals = np.exp(log_odds - log_normaliser) - labels
    variances = np.exp(log_odds - 2 * log_normaliser)
    weighted_features = pack.numbers * variances

    # Treat the intercept as an extra slot that is always active. Map missing categories to a padding slot after it.
    slots = np.where(pack.slots == dim - 1, dim, pack.slots).astype(np.intp)
    slots = np.column_stack([slots, np.full(len(slots), dim - 1)])

    def sum_by_slot(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            slots.ravel(),
            np.repeat(np.add.reduceat(values, pack.starts), slots.shape[1]),
            dim + 1,
        )

    gradient = sum_by_slot(residuals)
    gradient[:N_NUMBERS] = np.einsum("in,n->i", pack.numbers, residuals)
    hessian = np.zeros((dim + 1, dim + 1))
    run_variances = np.repeat(np.add.reduceat(variances, pack.starts), slots.shape[1])
    for column in slots.T:
        np.add.at(
            hessian.ravel(),
            (column[:, None] * (dim + 1) + slots).ravel(),
            run_variances,
        )
    cross_terms = np.stack([sum_by_slot(values) for values in weighted_features])
    cross_terms[:, :N_NUMBERS] = np.einsum("in,jn->ij", weighted_features, pack.numbers)
    hessian[:N_NUMBERS], hessian[:, :N_NUMBERS] = cross_terms, cross_terms.T
    return (
        float(np.sum(log_normaliser - labels * log_odds)),
        gradient[:dim],
        hessian[:dim, :dim],
    )
