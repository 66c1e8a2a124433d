"""In-memory reference implementations of cleaning and training, independent of the library."""

import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd

from neuraltable.schema import FEATURES

DECIMAL = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)

# A network is a list of matrices, each indexed [src + 1, dst] with the biases in row 0.
Matrices = list[np.ndarray]


@dataclass
class Rows:
    table: pd.DataFrame
    x: np.ndarray
    y: np.ndarray

    def where(self, mask) -> "Rows":
        mask = np.asarray(mask)
        return Rows(self.table[mask], self.x[mask], self.y[mask])

    def scaled_by(self, other: "Rows") -> "Rows":
        std = np.where(
            other.x.min(axis=0) == other.x.max(axis=0), 1, other.x.std(axis=0)
        )
        return Rows(self.table, (self.x - other.x.mean(axis=0)) / std, self.y)


def filter_valid_rows(df: pd.DataFrame) -> Rows:
    x = df[list(FEATURES)].to_numpy(float)
    rows = Rows(df, x, (df["diagnosis"] == "M").to_numpy(int))
    return rows.where(df["diagnosis"].isin(["B", "M"]) & np.isfinite(x).all(axis=1))


def parse_valid_rows(df: pd.DataFrame) -> Rows:
    df = df[df["id"].fillna("") != ""].copy()
    for name in FEATURES:
        df[name] = [
            float(t) if t and DECIMAL.fullmatch(t) else math.nan for t in df[name]
        ]
    return filter_valid_rows(df)


def load_scaled_splits(folder: str) -> tuple[Rows, Rows]:
    train, val = (
        parse_valid_rows(table(folder, f"{name}_data")) for name in ("train", "val")
    )
    return train.scaled_by(train), val.scaled_by(train)


def table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def to_weight_matrices(weights: pd.DataFrame, column: str = "weight") -> Matrices:
    layers = weights.groupby("layer")
    return [
        rows.pivot(index="src", columns="dst", values=column).to_numpy()
        for _, rows in layers
    ]


def start(folder: str, shape: str) -> Matrices:
    weights = table(folder, "start_weights")
    return to_weight_matrices(weights[weights["shape"] == shape])


def activations(network: Matrices, x: np.ndarray) -> Matrices:
    layers = [x]
    for matrix in network[:-1]:
        layers.append((1 + np.tanh((layers[-1] @ matrix[1:] + matrix[0]) / 2)) / 2)
    z = layers[-1] @ network[-1][1:] + network[-1][0]
    return [*layers, np.exp(z - np.logaddexp.reduce(z, axis=1, keepdims=True))]


def loss_and_accuracy(network: Matrices, rows: Rows) -> tuple[float, float]:
    probs = activations(network, rows.x)[-1]
    true_class_probs = np.clip(probs[np.arange(len(probs)), rows.y], 1e-15, 1 - 1e-15)
    return -np.log(true_class_probs).mean(), (probs.argmax(axis=1) == rows.y).mean()


def gradient(network: Matrices, rows: Rows) -> Matrices:
    *inputs, probs = activations(network, rows.x)
    delta = (probs - np.eye(probs.shape[1])[rows.y]) / len(probs)
    grads = []
    for matrix, a in zip(network[::-1], inputs[::-1]):
        grads.insert(0, np.insert(a, 0, 1, axis=1).T @ delta)
        delta = delta @ matrix[1:].T * (a - a * a)
    return grads


def run_gradient_descent(
    network: Matrices,
    rows: Rows,
    rate: float = 0.01,
    momentum: float = 0,
    epochs: int = 100,
) -> list[Matrices]:
    """Return snapshots of the network after 0, 1, ... ``epochs`` updates."""
    snapshots, velocity = [network], [np.zeros_like(matrix) for matrix in network]
    for _ in range(epochs):
        grads = gradient(
            [w - momentum * v for w, v in zip(snapshots[-1], velocity)], rows
        )
        velocity = [momentum * v + rate * g for v, g in zip(velocity, grads)]
        snapshots.append([w - v for w, v in zip(snapshots[-1], velocity)])
    return snapshots


def history(
    snapshots: list[Matrices], train: Rows, val: Rows, lagging_loss: bool
) -> np.ndarray:
    metrics = np.array(
        [loss_and_accuracy(w, train) + loss_and_accuracy(w, val) for w in snapshots]
    )
    logged = metrics[1:].copy()
    if lagging_loss:
        logged[:, 0] = metrics[:-1, 0]
    return logged


def find_stop_and_best_epochs(accuracies, patience: int) -> tuple[int | None, int]:
    """Return the early stopping epoch (or None) and the best epoch up to that point."""
    for epoch in range(1, len(accuracies) + 1):
        best_epoch = int(np.argmax(accuracies[:epoch])) + 1
        if epoch - best_epoch == patience:
            return epoch, best_epoch
    return None, best_epoch
