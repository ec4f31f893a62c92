"""CNN and LSTM classifiers that predict likes. Both treat a row's eight features as a single-channel sequence."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import takewhile

import numpy as np

from shelfsignal.models import layers

L2_STRENGTH = 1e-4
PROBABILITY_CLIP = 1e-7
SCORING_BATCH_SIZE = 128


@dataclass(frozen=True)
class Layer:
    """A function from ``layers``, with a name and tensor shapes if it has parameters."""

    apply: Callable
    name: str = ""
    shapes: Mapping[str, tuple[int, ...]] = field(default_factory=dict)


@dataclass(frozen=True)
class Architecture:
    """A stack of layers whose tensors are stored contiguously in a flat weight vector."""

    name: str
    stack: tuple[Layer, ...] = field(repr=False)

    def tensors(self) -> Iterator[tuple[str, str, tuple[int, ...], slice]]:
        """Yield the layer name, tensor name, shape and weight vector slice of each tensor."""
        end = 0
        for layer in self.stack:
            for tensor_name, shape in layer.shapes.items():
                start, end = end, end + math.prod(shape)
                yield layer.name, tensor_name, shape, slice(start, end)

    @property
    def n_weights(self) -> int:
        """The length of the weight vector, including batch normalisation statistics."""
        return sum(math.prod(shape) for _, _, shape, _ in self.tensors())

    def views(self, vector: np.ndarray) -> dict[str, dict[str, np.ndarray]]:
        """Return views that share memory with ``vector``, keyed by layer name and tensor name."""
        views = {layer.name: {} for layer in self.stack}
        for layer_name, tensor_name, shape, weight_slice in self.tensors():
            views[layer_name][tensor_name] = vector[weight_slice].reshape(shape)
        return views

    def penalised(self) -> np.ndarray:
        """Return a mask of the L2-regularised weights: all input kernels except the output layer's."""
        mask = np.zeros(self.n_weights, bool)
        for layer_name, tensor_name, _, weight_slice in self.tensors():
            mask[weight_slice] = tensor_name == "kernel" and layer_name != "output"
        return mask

    @property
    def normalised(self) -> list[str]:
        """The names of the batch normalisation layers, in order."""
        return [layer.name for layer in self.stack if "variance" in layer.shapes]

    def workspaces(self) -> list[layers.Workspace]:
        """Create one workspace per layer to reuse as ``spaces``. Each batch overwrites the previous one's buffers."""
        return [layers.Workspace() for _ in self.stack]

    def input_of(
        self, name: str, features: np.ndarray, tensors: dict, spaces: Sequence = ()
    ) -> np.ndarray:
        """Return the input activations of the named layer for a batch in inference mode."""
        x = np.ascontiguousarray(features.T[:, None])
        for layer, space in zip(
            takewhile(lambda layer: layer.name != name, self.stack),
            spaces or self.workspaces(),
        ):
            x, _ = layer.apply(x, tensors[layer.name], None, space)
        return x

    def forward(
        self,
        features: np.ndarray,
        tensors: dict,
        rng: np.random.Generator | None = None,
        spaces: Sequence = (),
    ):
        """Return the batch's probabilities and a function that backpropagates the logit gradients."""
        x = np.ascontiguousarray(features.T[:, None])
        tape = []
        for layer, space in zip(self.stack, spaces or self.workspaces()):
            x, layer_backward = layer.apply(x, tensors[layer.name], rng, space)
            tape.append((layer.name, layer_backward))

        def backward(d_logits: np.ndarray, gradients: dict) -> None:
            d_x = d_logits[None, None]
            while tape:
                layer_name, layer_backward = tape.pop()
                d_x = layer_backward(d_x, gradients[layer_name])

        return layers.sigmoid(x[0, 0].copy()), backward


@dataclass(frozen=True, eq=False)
class Network:
    """An architecture with weights."""

    architecture: Architecture
    weights: np.ndarray

    @property
    def name(self) -> str:
        """The architecture's name."""
        return self.architecture.name

    def penalty(self) -> float:
        """Return the L2 regularisation term of the loss."""
        return L2_STRENGTH * float(
            np.square(
                self.weights[self.architecture.penalised()], dtype=np.float64
            ).sum()
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the like probability for each row of ``features``, in the dtype of the weights.

        Batches are padded to a fixed size, so a row's result does not depend on the other rows in its batch. Rows
        with values large enough to overflow are rescored in extended precision.
        """
        with np.errstate(over="ignore", invalid="ignore"):
            probabilities = self._predict_in(self.weights.dtype, features)
            overflowed = np.isnan(probabilities) & ~np.isnan(features).any(axis=1)
            if overflowed.any():
                probabilities[overflowed] = self._predict_in(
                    np.longdouble, np.nan_to_num(features[overflowed])
                )
        return probabilities

    def _predict_in(self, dtype: np.dtype, features: np.ndarray) -> np.ndarray:
        tensors = self.architecture.views(self.weights.astype(dtype, copy=False))
        padded = np.pad(features, [(0, -len(features) % SCORING_BATCH_SIZE), (0, 0)])
        batches = padded.astype(dtype).reshape(
            -1, SCORING_BATCH_SIZE, features.shape[1]
        )
        forward = partial(
            self.architecture.forward,
            tensors=tensors,
            spaces=self.architecture.workspaces(),
        )
        return np.ravel([forward(batch)[0] for batch in batches])[: len(features)]


def cross_entropy(probabilities: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the binary cross-entropy of each row, with probabilities clipped away from 0 and 1."""
    clipped = probabilities.astype(np.float64).clip(
        PROBABILITY_CLIP, 1 - PROBABILITY_CLIP
    )
    return -np.log(np.where(labels == 1, clipped, 1 - clipped))


def initialize_network(architecture: Architecture, seed: int) -> Network:
    """Initialise Glorot-uniform kernels, orthogonal recurrent kernels, unit forget biases and identity batch norm."""
    rng = np.random.default_rng(seed)
    weights = np.zeros(architecture.n_weights)
    for tensors in architecture.views(weights).values():
        if "kernel" in tensors:
            *kernel_size, input_dim, output_dim = tensors["kernel"].shape
            limit = math.sqrt(6 / (math.prod(kernel_size) * (input_dim + output_dim)))
            tensors["kernel"][:] = rng.uniform(-limit, limit, tensors["kernel"].shape)
        if "recurrent" in tensors:
            q, r = np.linalg.qr(rng.normal(size=tensors["recurrent"].T.shape))
            tensors["recurrent"][:] = (q * np.sign(np.diag(r))).T
            tensors["bias"].reshape(4, -1)[1] = 1
        if "gamma" in tensors:
            tensors["gamma"][:] = tensors["variance"][:] = 1
    return Network(architecture, weights)


def _convolution(name: str, input_dim: int, filters: int) -> Layer:
    return Layer(
        layers.convolution,
        name,
        {"kernel": (2, input_dim, filters), "bias": (filters,)},
    )


def _lstm(name: str, input_dim: int, units: int) -> Layer:
    n_gates = 4 * units
    return Layer(
        layers.lstm,
        name,
        {
            "kernel": (input_dim, n_gates),
            "recurrent": (units, n_gates),
            "bias": (n_gates,),
        },
    )


def _batch_norm(name: str, channels: int) -> Layer:
    return Layer(
        layers.batch_norm,
        name,
        dict.fromkeys(("gamma", "beta", "mean", "variance"), (channels,)),
    )


def _classifier_head(input_dim: int) -> tuple[Layer, ...]:
    return (
        Layer(layers.dense, "dense", {"kernel": (input_dim, 32), "bias": (32,)}),
        Layer(layers.dropout),
        Layer(layers.linear, "output", {"kernel": (32, 1), "bias": (1,)}),
    )


def _build_cnn(name: str, keep_odd: bool) -> Architecture:
    stack = (
        _convolution("conv1", 1, 48),
        _batch_norm("norm1", 48),
        Layer(partial(layers.max_pool, keep_odd=keep_odd)),
        Layer(layers.append_zeros),
        _convolution("conv2", 48, 24),
        _batch_norm("norm2", 24),
        Layer(layers.flatten),
    )
    return Architecture(name, stack + _classifier_head(96 if keep_odd else 72))


# Pooling drops the seventh position, the only one that depends on the eighth feature, so CNN ignores popularity.
CNN = _build_cnn("CNN", keep_odd=False)
CNN_ALL_FEATURES = _build_cnn("CNN_ALL_FEATURES", keep_odd=True)
LSTM = Architecture(
    "LSTM",
    (
        _lstm("lstm1", 1, 48),
        _batch_norm("norm1", 48),
        _lstm("lstm2", 48, 24),
        Layer(layers.last_position),
        _batch_norm("norm2", 24),
        *_classifier_head(24),
    ),
)

ARCHITECTURES = {
    architecture.name: architecture for architecture in (CNN, LSTM, CNN_ALL_FEATURES)
}
# Candidates for model selection, in tie-break order.
CANDIDATE_ARCHITECTURES = (CNN, LSTM)
