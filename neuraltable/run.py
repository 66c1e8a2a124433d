"""Training run state. Its size depends on the model and epoch count, not on the dataset size."""

from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np

from neuraltable.model import Model, Network, Scaler
from neuraltable.schema import CLASSES
from neuraltable.settings import GRADIENT_DESCENT, Settings

# Split IDs for a dataset with one training split and one validation split.
TRAIN, VAL = 0, 1


class Metrics(NamedTuple):
    """Mean loss and accuracy per split. Validation metrics are None without a validation split."""

    train_loss: float
    train_acc: float
    val_loss: float | None = None
    val_acc: float | None = None

    def __str__(self) -> str:
        available_metrics = (
            pair for pair in zip(self._fields, self) if pair[1] is not None
        )
        return ", ".join(f"{name} {value:.4f}" for name, value in available_metrics)


@dataclass(eq=False)
class Run:
    """The model, optimizer state and metric history after ``epoch`` updates."""

    name: str
    settings: Settings
    model: Model
    velocity: np.ndarray
    train_parts: tuple[int, ...] = (TRAIN,)
    val_parts: tuple[int, ...] = ()
    epoch: int = 0
    measured: dict[int, Metrics] = field(default_factory=dict)
    best_epoch: int | None = None
    best_parameters: np.ndarray | None = None
    stopped_epoch: int | None = None

    @classmethod
    def begin(
        cls,
        name: str,
        settings: Settings,
        scaler: Scaler,
        initial_network: Network | None = None,
        n_classes: int = len(CLASSES),
        train_parts: tuple[int, ...] = (TRAIN,),
        val_parts: tuple[int, ...] = (),
    ) -> "Run":
        """Create a run at epoch 0 from ``initial_network``, defaulting to seeded random weights."""
        sizes = settings.sizes(len(scaler.features), n_classes)
        network = initial_network or Network.random(sizes, settings.seed)
        if network.sizes != sizes:
            raise ValueError(
                f"The start weights have sizes {network.sizes}, not {sizes}"
            )
        if settings.patience and not val_parts:
            raise ValueError("Early stopping needs validation rows")
        velocity = np.zeros_like(network.parameters)
        return cls(
            name, settings, Model(network, scaler), velocity, train_parts, val_parts
        )

    @property
    def finished(self) -> bool:
        """Whether early stopping has triggered or the final epoch has been evaluated."""
        return self.stopped_epoch is not None or self.settings.epochs in self.measured

    @property
    def metrics(self) -> Metrics:
        """The metrics for the model's current weights."""
        return self.measured[self.best_epoch if self.stopped_epoch else self.epoch]

    def logged(self, epoch: int) -> Metrics:
        """Return the history entry for an epoch.

        All metrics are computed after the epoch's weight update, except that plain gradient
        descent logs the training loss from before the update.
        """
        metrics = self.measured[epoch]
        if self.settings.optimizer == GRADIENT_DESCENT:
            return metrics._replace(train_loss=self.measured[epoch - 1].train_loss)
        return metrics

    def history(self) -> dict[int, Metrics]:
        """Return metrics by epoch, excluding epoch 0 and the epoch that triggered early stopping."""
        epochs = (
            epoch for epoch in self.measured if epoch not in (0, self.stopped_epoch)
        )
        return {epoch: self.logged(epoch) for epoch in epochs}

    def look_ahead(self) -> Network:
        """Return the network after a momentum-only step, used to compute the next gradient."""
        network = self.model.network
        momentum = self.settings.momentum
        if not momentum:
            return network
        return Network(network.sizes, network.parameters - momentum * self.velocity)

    def step(self, gradient: np.ndarray) -> None:
        """Update all weights and biases once, given the mean gradient at ``look_ahead``."""
        settings = self.settings
        self.velocity = (
            settings.momentum * self.velocity + settings.learning_rate * gradient
        )
        self._move_to(self.model.network.parameters - self.velocity)
        self.epoch += 1

    def record(self, metrics: Metrics) -> None:
        """Record this epoch's metrics and restore the best weights if early stopping triggers."""
        self.measured[self.epoch] = metrics
        if self.epoch == 0 or metrics.val_acc is None:
            return
        if (
            self.best_epoch is None
            or metrics.val_acc > self.measured[self.best_epoch].val_acc
        ):
            self.best_epoch, self.best_parameters = (
                self.epoch,
                self.model.network.parameters,
            )
        elif self.epoch - self.best_epoch == self.settings.patience:
            self.stopped_epoch = self.epoch
            self._move_to(self.best_parameters)

    def _move_to(self, parameters: np.ndarray) -> None:
        self.model = replace(
            self.model, network=Network(self.model.network.sizes, parameters)
        )
