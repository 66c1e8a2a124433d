"""Hyperparameters for a training run."""

import math
from dataclasses import dataclass

GRADIENT_DESCENT = "gradient_descent"
NESTEROV = "nesterov"

# Momentum coefficient per optimizer. Plain gradient descent is the same update with zero momentum.
MOMENTUM = {GRADIENT_DESCENT: 0.0, NESTEROV: 0.9}

DEFAULT_OPTIMIZER = GRADIENT_DESCENT
DEFAULT_LEARNING_RATE = 0.01
DEFAULT_MODEL = "gradient_descent"


@dataclass(frozen=True)
class Settings:
    """Training hyperparameters, validated on construction before any data is read.

    ``layers`` holds the hidden layer sizes. ``patience`` is the number of epochs without improved
    validation accuracy before training stops; 0 disables early stopping. ``seed`` controls weight
    initialization unless the caller supplies the initial weights.
    """

    layers: tuple[int, ...] = (24, 24)
    learning_rate: float = DEFAULT_LEARNING_RATE
    epochs: int = 100
    optimizer: str = DEFAULT_OPTIMIZER
    patience: int = 0
    seed: int = 1

    def __post_init__(self) -> None:
        object.__setattr__(self, "layers", tuple(self.layers))
        if any(size < 1 for size in self.layers):
            raise ValueError(
                f"Every hidden layer needs a neuron, got sizes {self.layers}"
            )
        if not (math.isfinite(self.learning_rate) and self.learning_rate > 0):
            raise ValueError(
                f"The learning rate must be positive, got {self.learning_rate}"
            )
        if self.epochs < 1:
            raise ValueError(f"Training needs at least one epoch, got {self.epochs}")
        if self.optimizer not in MOMENTUM:
            raise ValueError(
                f"Unknown optimizer {self.optimizer!r}; choose from {list(MOMENTUM)}"
            )
        if self.patience < 0:
            raise ValueError(f"Patience cannot be negative, got {self.patience}")

    @property
    def momentum(self) -> float:
        """The optimizer's momentum coefficient."""
        return MOMENTUM[self.optimizer]

    def sizes(self, n_features: int, n_classes: int) -> tuple[int, ...]:
        """Return all layer sizes, from the input layer to the output layer."""
        return (n_features, *self.layers, n_classes)
