"""Classifier parameters and the NumPy computations that tasks run on each block of rows."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np

# Rows per matrix multiplication. Small enough to keep a block's activations in the CPU cache.
BLOCK_ROWS = 1024

# Limits per pass over the data. The parameter limit caps the broadcast at 8 MB across all models,
# and the model limit bounds the outputs per row batch. Exceeding either requires multiple passes.
MAX_PARAMETERS = 1_000_000
MAX_MODELS = 256

# Z-scores are clipped to this magnitude so that weighted sums of extreme outliers stay finite.
_LARGEST_INPUT = 1e300


def row_blocks(n_rows: int) -> Iterator[slice]:
    """Return slices that split ``n_rows`` rows into blocks of ``BLOCK_ROWS``."""
    return (slice(start, start + BLOCK_ROWS) for start in range(0, n_rows, BLOCK_ROWS))


@dataclass(frozen=True, eq=False)
class Network:
    """A dense network with sigmoid hidden layers and a softmax output.

    ``parameters`` is flat and ordered like the weights table, by ``(layer, dst, src)`` with each
    neuron's bias first. Inputs and activations have one column per sample. Adding a leading
    batch axis to all three evaluates many small networks with the same layer sizes at once.
    """

    sizes: tuple[int, ...]
    parameters: np.ndarray

    @classmethod
    def random(cls, sizes: Sequence[int], seed: int) -> "Network":
        """Initialize a network with standard normal weights and biases."""
        randn = np.random.RandomState(seed).standard_normal
        layers = [
            (randn((n_out, n_in)), randn((n_out, 1))) for n_in, n_out in pairwise(sizes)
        ]
        return cls(
            tuple(sizes),
            np.concatenate([np.hstack([b, w]) for w, b in layers], axis=None),
        )

    @classmethod
    def of_layers(cls, layers: Sequence[Mapping[str, Sequence]]) -> "Network":
        """Build a network from bundle layers with weights ``w[dst][src]`` and biases ``b[dst]``."""
        sizes = (len(layers[0]["w"][0]), *(len(layer["b"]) for layer in layers))
        matrices = [np.column_stack([layer["b"], layer["w"]]) for layer in layers]
        return cls(sizes, np.concatenate(matrices, axis=None))

    def layers(self) -> list[np.ndarray]:
        """Return one matrix per layer. Each row holds a neuron's bias followed by its weights."""
        matrices = []
        start = 0
        batch_shape = self.parameters.shape[:-1]
        for n_in, n_out in pairwise(self.sizes):
            end = start + n_out * (n_in + 1)
            matrices.append(
                self.parameters[..., start:end].reshape(*batch_shape, n_out, n_in + 1)
            )
            start = end
        return matrices

    def positions(self) -> dict[str, np.ndarray]:
        """Return the ``layer``, ``dst`` and ``src`` of every parameter. Biases have ``src`` -1."""
        grids = [
            np.mgrid[layer : layer + 1, :n_out, -1:n_in].reshape(3, -1)
            for layer, (n_in, n_out) in enumerate(pairwise(self.sizes), start=1)
        ]
        return dict(zip(("layer", "dst", "src"), np.hstack(grids).astype(np.int32)))

    def forward(self, inputs: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Return the pre-activations (from layer 1) and the activations (including the inputs)."""
        zs, activations = [], [inputs]
        with np.errstate(over="ignore", invalid="ignore"):
            for layer in self.layers():
                z = layer[..., 1:] @ activations[-1]
                z += layer[..., :1]
                zs.append(z)
                activations.append(
                    _sigmoid(z) if len(zs) < len(self.sizes) - 1 else _softmax(z)
                )
        return zs, activations

    def gradient_sum(
        self, activations: list[np.ndarray], labels: np.ndarray
    ) -> np.ndarray:
        """Return the cross-entropy gradient, summed over samples for accumulation across blocks.

        Samples with a negative label are padding and don't contribute.
        """
        labels = labels[..., None, :]
        error = (activations[-1] - (labels == np.arange(self.sizes[-1])[:, None])) * (
            labels >= 0
        )
        grads = Network(
            self.sizes, np.empty((*error.shape[:-2], self.parameters.shape[-1]))
        )
        for layer, grad, inputs in reversed(
            list(zip(self.layers(), grads.layers(), activations))
        ):
            grad[..., 0] = error.sum(axis=-1)
            grad[..., 1:] = error @ inputs.mT
            if inputs is not activations[0]:
                error = layer[..., 1:].mT @ error
                error *= inputs
                error *= 1 - inputs
        return grads.parameters

    def input_slopes(
        self, activations: list[np.ndarray], class_index: int
    ) -> np.ndarray:
        """Return the per-sample gradient of one class's probability with respect to the inputs."""
        class_prob = activations[-1][class_index]
        grads = -class_prob * activations[-1]
        grads[class_index] += class_prob
        for layer, inputs in reversed(list(zip(self.layers(), activations))):
            grads = layer[:, 1:].T @ grads
            if inputs is not activations[0]:
                grads *= inputs * (1 - inputs)
        return grads


@dataclass(frozen=True, eq=False)
class Scaler:
    """The mean and standard deviation used to standardize each named feature."""

    features: tuple[str, ...]
    mean: np.ndarray
    std: np.ndarray

    @classmethod
    def fitted(
        cls,
        features: Sequence[str],
        mean: np.ndarray,
        std: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> "Scaler":
        """Build a scaler from statistics. Constant features get divisor 1 and map to exactly 0."""
        is_constant = low == high
        divisor = np.where(is_constant | (std == 0), 1.0, std)
        return cls(tuple(features), np.where(is_constant, low, mean), divisor)

    def inputs(self, rows: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
        """Standardize raw rows and transpose them to network inputs, one column per sample."""
        with np.errstate(over="ignore", invalid="ignore"):
            z_scores = np.subtract(rows, self.mean, out=None if out is None else out.T)
            z_scores /= self.std
        return z_scores.clip(-_LARGEST_INPUT, _LARGEST_INPUT, out=z_scores).T


@dataclass(frozen=True, eq=False)
class Model:
    """A network together with the scaler that standardizes its inputs."""

    network: Network
    scaler: Scaler

    def __post_init__(self) -> None:
        if len(self.scaler.features) != self.width:
            raise ValueError(
                f"The network has {self.width} inputs, "
                f"but the scaler has {len(self.scaler.features)} features"
            )

    @classmethod
    def unscaled(cls, network: Network) -> "Model":
        """Build a model for already standardized rows, with features named by position."""
        names = tuple(f"x{i}" for i in range(network.sizes[0]))
        return cls(network, Scaler(names, np.zeros(len(names)), np.ones(len(names))))

    @property
    def width(self) -> int:
        """The number of input features."""
        return self.network.sizes[0]

    def forward(self, rows: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Standardize raw rows and run ``Network.forward``."""
        return self.network.forward(self.scaler.inputs(rows))

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each raw row."""
        result = np.empty((len(rows), self.network.sizes[-1]))
        for block in row_blocks(len(rows)):
            _, activations = self.forward(rows[block])
            result[block] = activations[-1].T
        return result


type NamedModels = Mapping[str, Model] | Iterable[tuple[str, Model]]


def check_broadcast_size(n_parameters: int) -> None:
    """Raise ``ValueError`` if a broadcast would exceed ``MAX_PARAMETERS`` parameters."""
    if n_parameters > MAX_PARAMETERS:
        raise ValueError(
            f"One pass can hold {MAX_PARAMETERS:,} parameters; use a smaller model"
        )


def batch_by_parameter_count(
    items: Iterable, n_parameters: Callable[..., int], share: float = 1
) -> Iterator[list]:
    """Batch items in order, up to the per-pass parameter and model limits scaled by ``share``."""
    batch, total = [], 0
    for item in items:
        total += n_parameters(item)
        if batch and (
            total > share * MAX_PARAMETERS or len(batch) >= share * MAX_MODELS
        ):
            yield batch
            batch, total = [], n_parameters(item)
        batch.append(item)
    if batch:
        yield batch


def batch_models(models: NamedModels, share: float = 1) -> Iterator[dict[str, Model]]:
    """``in_waves`` for named models. Those of a wave take the same features."""
    named_models = models.items() if isinstance(models, Mapping) else models
    for _, group in groupby(named_models, key=lambda pair: pair[1].scaler.features):
        yield from map(
            dict,
            batch_by_parameter_count(
                group, lambda pair: pair[1].network.parameters.size, share
            ),
        )


def _sigmoid(z: np.ndarray) -> np.ndarray:
    values = np.negative(z)
    np.exp(values, out=values)
    values += 1
    return np.reciprocal(values, out=values)


def _softmax(z: np.ndarray) -> np.ndarray:
    values = np.exp(z - z.max(axis=-2, keepdims=True))
    values /= values.sum(axis=-2, keepdims=True)
    return values
