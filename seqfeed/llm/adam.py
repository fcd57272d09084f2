"""Adam optimizer for the small text models."""

from collections.abc import Sequence

import numpy as np

_BETAS = (0.9, 0.99)
_EPSILON = 1e-8


class Adam:
    """Adam optimizer that updates parameter arrays in place (Kingma and Ba, 2015)."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._slots = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], rate: float) -> None:
        self._steps += 1
        beta1, beta2 = _BETAS
        step_size = rate * (1 - beta2**self._steps) ** 0.5 / (1 - beta1**self._steps)
        for (param, exp_avg, exp_avg_sq), gradient in zip(
            self._slots, gradients, strict=True
        ):
            scratch = np.empty_like(param)
            exp_avg *= beta1
            exp_avg += np.multiply(gradient, 1 - beta1, out=scratch)
            exp_avg_sq *= beta2
            exp_avg_sq += np.multiply(
                np.square(gradient, out=scratch), 1 - beta2, out=scratch
            )
            np.sqrt(exp_avg_sq, out=scratch)
            scratch += _EPSILON
            param -= np.multiply(
                np.divide(exp_avg, scratch, out=scratch), step_size, out=scratch
            )
