"""Architecture and weight tensors of a BERT masked language model (Devlin et al., 2019)."""

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

WORD_EMBEDDINGS = "bert.embeddings.word_embeddings.weight"
POSITION_EMBEDDINGS = "bert.embeddings.position_embeddings.weight"
TYPE_EMBEDDINGS = "bert.embeddings.token_type_embeddings.weight"
OUTPUT_BIAS = "cls.predictions.bias"

# Every task loads the entire model, so cap weights at 1 GiB. The full-size model is about 40 MB.
MAX_MODEL_VALUES = 1 << 28

_LAYER_NUMBER_PATTERN = re.compile(r"bert\.encoder\.layer\.(\d+)\.")


@dataclass(frozen=True)
class Architecture:
    """Encoder dimensions. The defaults match the full-size model."""

    vocab_size: int
    width: int = 256
    layers: int = 6
    feed_forward: int = 512
    heads: int = 4
    positions: int = 2048
    token_types: int = 2

    def __post_init__(self) -> None:
        if self.layers < 1 or self.width % self.heads:
            raise ValueError(
                f"Need at least one layer, and heads that divide the width: {self}"
            )
        if self.n_values > MAX_MODEL_VALUES:
            raise ValueError(
                f"Too large to broadcast, with {self.n_values} values: {self}"
            )

    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Map each tensor name to its shape, in flat vector storage order."""
        width = self.width
        modules = {"bert.embeddings.LayerNorm": (width,)}
        for layer_index in range(self.layers):
            layer = f"bert.encoder.layer.{layer_index}"
            for projection in ("self.query", "self.key", "self.value", "output.dense"):
                modules[f"{layer}.attention.{projection}"] = (width, width)
            modules[f"{layer}.attention.output.LayerNorm"] = (width,)
            modules[f"{layer}.intermediate.dense"] = (self.feed_forward, width)
            modules[f"{layer}.output.dense"] = (width, self.feed_forward)
            modules[f"{layer}.output.LayerNorm"] = (width,)
        modules["cls.predictions.transform.dense"] = (width, width)
        modules["cls.predictions.transform.LayerNorm"] = (width,)

        shapes = {
            WORD_EMBEDDINGS: (self.vocab_size, width),
            POSITION_EMBEDDINGS: (self.positions, width),
            TYPE_EMBEDDINGS: (self.token_types, width),
            OUTPUT_BIAS: (self.vocab_size,),
        }
        for module, shape in modules.items():
            shapes[f"{module}.weight"] = shape
            shapes[f"{module}.bias"] = shape[:1]
        return shapes

    @property
    def n_values(self) -> int:
        return sum(map(math.prod, self.shapes().values()))

    def tensors(self, values: np.ndarray) -> dict[str, np.ndarray]:
        """View a flat vector of weights, gradients or optimizer moments as named tensors."""
        views, start = {}, 0
        for name, shape in self.shapes().items():
            end = start + math.prod(shape)
            views[name] = values[start:end].reshape(shape)
            start = end
        return views


@dataclass(frozen=True, eq=False)
class Model:
    """An architecture and its weights, stored as one flat vector."""

    architecture: Architecture
    values: np.ndarray

    @classmethod
    def random(
        cls, architecture: Architecture, pad_id: int, std: float = 0.02, seed: int = 42
    ) -> "Model":
        """Initialize the weight matrices from a normal distribution.

        Biases and the padding embedding start at 0, and LayerNorm weights at 1.
        """
        rng = np.random.default_rng(seed)
        model = cls(architecture, np.zeros(architecture.n_values, np.float32))
        tensors = model.tensors()
        for name, tensor in tensors.items():
            if tensor.ndim == 2:
                tensor[:] = rng.normal(0, std, tensor.shape)
            elif name.endswith("LayerNorm.weight"):
                tensor[:] = 1
        tensors[WORD_EMBEDDINGS][pad_id] = 0
        return model

    @classmethod
    def from_tensors(
        cls, tensors: Mapping[str, np.ndarray], vocab_size: int, heads: int = 4
    ) -> "Model":
        """Build a model from named tensors, inferring the architecture from their shapes.

        Raises ``ValueError`` if a tensor is missing or has the wrong shape.
        """

        def get_shape(name: str) -> tuple[int, ...]:
            if name not in tensors:
                raise ValueError(f"The checkpoint lacks the tensor {name}")
            return tensors[name].shape

        layers = [
            int(match[1])
            for match in map(_LAYER_NUMBER_PATTERN.match, tensors)
            if match
        ]
        architecture = Architecture(
            vocab_size,
            width=get_shape(WORD_EMBEDDINGS)[-1],
            layers=max(layers, default=0) + 1,
            feed_forward=get_shape("bert.encoder.layer.0.intermediate.dense.weight")[0],
            heads=heads,
            token_types=get_shape(TYPE_EMBEDDINGS)[0],
        )
        shapes = architecture.shapes()
        for name, expected in shapes.items():
            if get_shape(name) != expected:
                raise ValueError(
                    f"The tensor {name} has shape {get_shape(name)}, not {expected}"
                )
        return cls(
            architecture, np.concatenate([tensors[name].ravel() for name in shapes])
        )

    def tensors(self) -> dict[str, np.ndarray]:
        return self.architecture.tensors(self.values)

    def astype(self, dtype: str) -> "Model":
        """Cast the model to ``float32`` or ``float64``. Tasks compute in the weights' dtype."""
        return Model(self.architecture, self.values.astype(dtype, copy=False))
