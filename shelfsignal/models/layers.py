"""The arithmetic of the two networks' layers on one batch of rows, as tasks run it.

Activations are indexed [position, channel, row]. A layer takes its input, its tensors, a random generator,
which is None outside training, and its workspace. It returns its output and a function ``back(d_output, gradients)``
that stores the gradients of its tensors and returns the gradient of its input. Both hold until the workspace is used
for the next batch.
"""

import math

import numpy as np

NORM_EPSILON = 1e-3
DROPOUT_RATE = 0.4
CACHE_LINE_BYTES = 64


class Workspace:
    """The arrays that one layer uses again for every batch.

    New ones would have the system hand out and clear megabytes for each batch. They also begin at a cache line, so
    that no vector instruction straddles two.
    """

    def __init__(self):
        self._arrays = {}

    def array(self, name, like, shape=None):
        """The named array, with the type of ``like`` and by default its shape. At first it holds zeros."""
        shape = shape or like.shape
        key = (name, shape, like.dtype)
        if key not in self._arrays:
            n_bytes = math.prod(shape) * like.itemsize
            memory = np.zeros(n_bytes + CACHE_LINE_BYTES, np.uint8)
            self._arrays[key] = np.ndarray(
                shape, like.dtype, memory, -memory.ctypes.data % CACHE_LINE_BYTES
            )
        return self._arrays[key]

    def per_row(self, name, by_channel, x):
        """A value per channel, repeated for the rows of ``x``, so that NumPy can take a whole position in one loop."""
        repeated = self.array(name, x, x.shape[1:])
        repeated[:] = by_channel[:, None]
        return repeated


def sigmoid(x):
    """Apply the logistic function in place. An overflow on the way gives exactly 0, so it is ignored."""
    with np.errstate(over="ignore"):
        np.exp(np.negative(x, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _channel_sums(x):
    return (x @ np.ones(x.shape[2], x.dtype)).sum(axis=0)


def _outer_sums(x, d_output):
    return (x @ d_output.transpose(0, 2, 1)).sum(axis=0)


def linear(x, tensors, rng, space):
    """Multiply every position by the kernel and add the bias."""
    kernel = tensors["kernel"].reshape(x.shape[1], -1)

    def back(d_output, gradients):
        gradients["kernel"].reshape(kernel.shape)[:] = _outer_sums(x, d_output)
        gradients["bias"][:] = _channel_sums(d_output)
        return np.matmul(kernel, d_output, out=space.array("d_linear", x))

    output = np.matmul(
        kernel.T, x, out=space.array("output", x, (len(x), kernel.shape[1], x.shape[2]))
    )
    output += space.per_row("bias", tensors["bias"], output)
    return output, back


def dense(x, tensors, rng, space):
    """A linear layer followed by ReLU."""
    output, back_linear = linear(x, tensors, rng, space)
    np.maximum(output, space.array("zeros", output, output.shape[1:]), out=output)

    def back(d_output, gradients):
        return back_linear(
            np.multiply(d_output, output > 0, out=space.array("d_active", output)),
            gradients,
        )

    return output, back


def convolution(x, tensors, rng, space):
    """A dense layer over each pair of neighbouring positions."""
    pairs = space.array("pairs", x, (len(x) - 1, 2 * x.shape[1], x.shape[2]))
    output, back_dense = dense(
        np.concatenate([x[:-1], x[1:]], axis=1, out=pairs), tensors, rng, space
    )

    def back(d_output, gradients):
        d_pairs = back_dense(d_output, gradients)
        d_input = space.array("d_input", x)
        d_input[:-1], d_input[-1] = d_pairs[:, : x.shape[1]], 0
        d_input[1:] += d_pairs[:, x.shape[1] :]
        return d_input

    return output, back


def append_zeros(x, tensors, rng, space):
    """Add one empty position, so that a convolution keeps the length."""
    output = space.array("output", x, (len(x) + 1, *x.shape[1:]))
    output[:-1] = x
    return output, lambda d_output, gradients: d_output[:-1]


def max_pool(x, tensors, rng, space, keep_odd=False):
    """The larger of each two positions; a last, odd one is dropped unless ``keep_odd``."""
    pairs = len(x) // 2
    left = slice(0, 2 * pairs, 2)
    right = slice(1, 2 * pairs, 2)
    odd = slice(2 * pairs, None if keep_odd else 0)

    def back(d_output, gradients):
        d_input = space.array("d_input", x)
        d_left = np.multiply(
            d_output[:pairs], x[left] >= x[right], out=space.array("d_left", x[left])
        )
        d_input[left] = d_left
        np.subtract(d_output[:pairs], d_left, out=d_input[right])
        d_input[odd] = d_output[pairs:]
        return d_input

    output = space.array("output", x, (pairs + len(x[odd]), *x.shape[1:]))
    np.maximum(x[left], x[right], out=output[:pairs])
    output[pairs:] = x[odd]
    return output, back


def flatten(x, tensors, rng, space):
    """Line the channels up, position after position."""
    return x.reshape(1, -1, x.shape[2]), lambda d_output, gradients: d_output.reshape(
        x.shape
    )


def last_position(x, tensors, rng, space):
    """Keep only the end of the sequence."""

    def back(d_output, gradients):
        d_input = space.array("d_input", x)
        d_input[-1:] = d_output
        return d_input

    return x[-1:], back


def dropout(x, tensors, rng, space):
    """In training, silence a random share of the values and scale up the others."""
    if rng is None:
        return x, None
    kept = (rng.random(x.shape, np.float32) >= DROPOUT_RATE) / x.dtype.type(
        1 - DROPOUT_RATE
    )
    return x * kept, lambda d_output, gradients: d_output * kept


def channel_moments(x):
    """Each channel's number of values, their sum and the sum of their squares, in double precision."""
    counts = np.full(x.shape[1], x.shape[0] * x.shape[2])
    return np.array([counts, _channel_sums(x), np.vecdot(x, x).sum(axis=0)], np.float64)


def batch_norm(x, tensors, rng, space):
    """Standardise each channel by the stored statistics; in training by the batch's."""
    output = space.array("output", x)
    if rng is None:
        scale = tensors["gamma"] / np.sqrt(tensors["variance"] + NORM_EPSILON)
        np.multiply(x, space.per_row("scale", scale, x), out=output)
        output += space.per_row("term", tensors["beta"] - tensors["mean"] * scale, x)
        return output, None
    count = x.shape[0] * x.shape[2]
    centred = np.subtract(
        x,
        space.per_row("term", _channel_sums(x) / count, x),
        out=space.array("centred", x),
    )
    variance = np.vecdot(centred, centred).sum(axis=0) / count
    inverse = 1 / np.sqrt(variance + NORM_EPSILON)
    scale = space.per_row("scale", tensors["gamma"] * inverse, x)

    def back(d_output, gradients):
        gradients["beta"][:] = _channel_sums(d_output)
        gradients["gamma"][:] = np.vecdot(d_output, centred).sum(axis=0) * inverse
        d_input = np.multiply(
            centred,
            space.per_row("term", gradients["gamma"] * inverse / -count, x),
            out=centred,
        )
        d_input += d_output
        d_input -= space.per_row("term", gradients["beta"] / count, x)
        return np.multiply(d_input, scale, out=d_input)

    np.multiply(centred, scale, out=output)
    output += space.per_row("term", tensors["beta"], x)
    return output, back


def lstm(x, tensors, rng, space):
    """The hidden state after each position. The gates come in the order input, forget, update, output."""
    steps, width, n_rows = x.shape
    units = len(tensors["recurrent"])
    one = np.array(1, x.dtype)
    half = np.array(0.5, x.dtype)
    # With the input, a constant and the hidden state stacked, a step is a single matrix product.
    matrix = np.concatenate(
        [tensors["kernel"], tensors["bias"][None], tensors["recurrent"]]
    )
    stacked = space.array("stacked", x, (steps + 1, len(matrix), n_rows))
    stacked[:-1, :width], stacked[:, width] = x, 1
    hidden = stacked[1:, width + 1 :]
    # The first step has no hidden state yet.
    used = [slice(width + 1), *[slice(None)] * (steps - 1)]
    # As sigmoid(z) is (tanh(z / 2) + 1) / 2, a single tanh serves all four gates.
    by_gate = (
        matrix.reshape(-1, 4, units) * np.array([[0.5], [0.5], [1], [0.5]], x.dtype)
    ).transpose(1, 2, 0)
    # A step's gates, what it keeps of the cell, and its squashed cell. Only training looks back at earlier steps.
    trace = space.array("trace", x, (1 if rng is None else steps, 6, units, n_rows))
    cell, term = space.array("state", x, (2, units, n_rows))
    cell[:] = 0
    for step, part in enumerate(used):
        values = trace[step % len(trace)]
        enter, keep, update, show, kept, squashed = values
        gates = np.matmul(by_gate[:, :, part], stacked[step, part], out=values[:4])
        np.tanh(gates, out=gates)
        for logistic in (gates[:2], show):
            logistic += one
            logistic *= half
        np.multiply(keep, cell, out=kept)
        np.multiply(enter, update, out=cell)
        cell += kept
        np.multiply(show, np.tanh(cell, out=squashed), out=hidden[step])

    def back(d_output, gradients):
        d_matrix, of_step = space.array("d_matrix", x, (2, *matrix.shape))
        d_input = space.array("d_input", x)
        d_stacked = space.array("d_stacked", stacked[0])
        d_gates = space.array("d_gates", x, (4 * units, n_rows))
        d_enter, d_keep, d_update, d_show = d_gates.reshape(4, units, n_rows)
        d_hidden, d_cell = d_stacked[width + 1 :], cell
        d_matrix[:] = d_hidden[:] = d_cell[:] = 0
        for step, part in reversed(list(enumerate(used))):
            (enter, keep, update, show, kept, squashed), shown = (
                trace[step],
                hidden[step],
            )
            d_hidden += d_output[step]
            np.subtract(show, np.multiply(shown, squashed, out=term), out=term)
            d_cell += np.multiply(d_hidden, term, out=term)
            np.multiply(d_hidden, shown, out=d_show)
            d_show *= np.subtract(one, show, out=term)
            np.multiply(d_cell, enter, out=d_update)
            np.multiply(d_update, update, out=d_enter)
            d_enter *= np.subtract(one, enter, out=term)
            d_update *= np.subtract(
                one, np.multiply(update, update, out=term), out=term
            )
            np.multiply(d_cell, kept, out=d_keep)
            d_keep *= np.subtract(one, keep, out=term)
            d_cell *= keep
            d_matrix[part] += np.matmul(
                stacked[step, part], d_gates.T, out=of_step[part]
            )
            np.matmul(matrix[part], d_gates, out=d_stacked[part])
            d_input[step] = d_stacked[:width]
        gradients["kernel"][:] = d_matrix[:width]
        gradients["bias"][:] = d_matrix[width]
        gradients["recurrent"][:] = d_matrix[width + 1 :]
        return d_input

    return hidden, back
