"""Tests for batch encoding of model inputs, using a per-value binary search as the reference."""

import numpy as np
import pyarrow as pa
import pytest

from larder.ml.packing import N_NUMBERS, Encoder


def make_encoder_inputs(values: np.ndarray, centers: list) -> list[pa.Array]:
    return [
        *[pa.array(values)] * N_NUMBERS,
        pa.array(centers, pa.int64()),
        *[pa.nulls(len(centers), pa.string())] * 8,
    ]


@pytest.mark.parametrize(
    "cuts",
    [[], [0.0], [-1.7e308, 0.5, 1.7e308], [0, 5e-324, 1e-323], np.linspace(-2, 2, 300)],
)
def test_bins_match_binary_search(cuts):
    adjacent = [
        np.nextafter(np.array(cuts, float), direction)
        for direction in (-np.inf, np.inf)
    ]
    values = np.concatenate(
        [
            cuts,
            *adjacent,
            [np.nan, np.inf, -np.inf, -0.0],
            np.random.default_rng(0).normal(size=999),
        ]
    )
    bins, _ = Encoder([], [cuts] * N_NUMBERS).encode(
        make_encoder_inputs(values, [None] * len(values))
    )
    assert bins.tolist() == [np.searchsorted(cuts, values).tolist()] * N_NUMBERS


@pytest.mark.parametrize("n_centers, n_bytes", [(249, 1), (250, 2)])
def test_slots_use_smallest_dtype_and_sentinel_for_null_or_unseen_values(
    n_centers, n_bytes
):
    encoder = Encoder([f"center_id_{center}" for center in range(n_centers)])
    _, slots = encoder.encode(
        make_encoder_inputs(np.zeros(4), [n_centers - 1, None, 0, -1])
    )
    sentinel = N_NUMBERS + n_centers
    assert slots.itemsize == n_bytes and slots[:, 0].tolist() == [
        sentinel - 1,
        sentinel,
        N_NUMBERS,
        sentinel,
    ]
