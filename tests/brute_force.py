"""Reference implementations of feature preparation and logistic regression in pandas and NumPy."""

import numpy as np
import pandas as pd

from larder.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def read(data_dir: str, name: str) -> pd.DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def usable(df: pd.DataFrame) -> pd.DataFrame:
    """Add ``discount_ratio`` and keep the rows with finite numeric features and a non-zero base price."""
    df = df.assign(discount_ratio=(1 - df.checkout_price / df.base_price).clip(lower=0))
    return df[
        np.isfinite(df[list(NUMERIC_FEATURES)]).all(axis=1) & (df.base_price != 0)
    ]


def training_rows(data_dir: str, threshold: float | None = None) -> pd.DataFrame:
    """Return the usable demand rows, labelled and joined to their dimensions."""
    df = read(data_dir, "demand")
    threshold = np.nanmedian(df.num_orders) if threshold is None else threshold
    df["waste_label"] = np.where(df.num_orders <= threshold, 1, 0)
    for name, join_key in (("meal_info", "meal_id"), ("center_info", "center_id")):
        df = df.join(read(data_dir, name).set_index(join_key), on=join_key)
    return usable(df)


def encode(
    df: pd.DataFrame, train_df: pd.DataFrame, standardize: bool = True
) -> pd.DataFrame:
    """Build the feature matrix, with scaling and one-hot categories fitted on ``train_df``."""
    columns = {name: df[name] for name in NUMERIC_FEATURES}
    if standardize:
        columns = {
            name: (df[name] - train_df[name].mean()) / train_df[name].std(ddof=0)
            for name in columns
        }
    for name in CATEGORICAL_FEATURES:
        for value in sorted(train_df[name].dropna().unique()):
            columns[f"{name}_{value if isinstance(value, str) else int(value)}"] = (
                df[name] == value
            )
    return pd.DataFrame(columns).astype(float)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Apply the logistic function."""
    return 1 / (1 + np.exp(-margins))


def logistic_objective(
    features: pd.DataFrame, labels: pd.Series, weights: pd.Series
) -> float:
    """Return the summed log-loss plus an L2 penalty of half the squared weights, excluding 'intercept'."""
    coefficients = weights[features.columns]
    margins = features @ coefficients + weights["intercept"]
    return (
        np.logaddexp(0, margins) - labels * margins
    ).sum() + coefficients @ coefficients / 2


def logistic_optimum(features: pd.DataFrame, labels: pd.Series) -> pd.Series:
    """Find the weights that minimise ``logistic_objective`` using Newton's method."""
    design_matrix = features.assign(intercept=1.0)
    x, y = design_matrix.to_numpy(), labels.to_numpy()
    penalty = np.diag((design_matrix.columns != "intercept").astype(float))
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = sigmoid(x @ weights)
        weights -= np.linalg.solve(
            (x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - y) + penalty @ weights
        )
    return pd.Series(weights, design_matrix.columns)
