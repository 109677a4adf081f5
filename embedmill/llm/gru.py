"""A gated recurrent language model with a class-factored softmax, in NumPy, for use inside tasks.

Documents are runs of symbols that close with `END`. They are laid end to end in parallel lanes, which
advance one window at a time. The state is carried from window to window and cleared after each `END`;
gradients stop at a window's start. Arrays have their lanes or tokens on the last axis.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from math import prod

import numpy as np

from embedmill.arrays import batch_slices
from embedmill.llm.texts import slices_from_offsets

END_SYMBOL = 0

_MAX_LANES = 256
_MIN_UPDATES = 200
_ADAM_BETAS = (0.9, 0.99)


@dataclass(frozen=True)
class GruShape:
    """Symbol `s` is member `s % class_size` of class `s // class_size`."""

    width: int = 16
    classes: int = 32
    class_size: int = 32
    window: int = 16

    @property
    def symbols(self) -> int:
        return self.classes * self.class_size

    @property
    def parameters(self) -> dict[str, tuple[int, ...]]:
        """Gate rows come in the order update, reset, candidate."""
        return {
            "embedding": (self.width, self.symbols),
            "input_weights": (3 * self.width, self.width),
            "state_weights": (3 * self.width, self.width),
            "gate_bias": (3 * self.width, 1),
            "class_weights": (self.classes, self.width),
            "class_bias": (self.classes, 1),
            "member_weights": (self.classes, self.class_size, self.width),
            "member_bias": (self.classes, self.class_size, 1),
        }


class Gru:
    """All parameters as one `vector`, which can be averaged, and by name as views of it."""

    def __init__(self, shape: GruShape, vector: np.ndarray | None = None) -> None:
        offsets = np.cumsum([0, *map(prod, shape.parameters.values())])
        self.shape = shape
        self.vector = np.zeros(offsets[-1], np.float32) if vector is None else vector
        parts = zip(shape.parameters.items(), slices_from_offsets(offsets))
        self.named = {
            name: self.vector[part].reshape(size) for (name, size), part in parts
        }

    def __reduce__(self):
        return Gru, (self.shape, self.vector)

    @classmethod
    def from_frequencies(
        cls, shape: GruShape, frequencies: np.ndarray, seed: int = 0
    ) -> "Gru":
        """An untrained network that predicts each symbol by its positive frequency, whatever precedes it."""
        network = cls(shape)
        random = np.random.default_rng(seed)
        for name in ("embedding", "input_weights", "state_weights"):
            network.named[name][:] = random.normal(
                0, 0.5 / np.sqrt(shape.width), shape.parameters[name]
            )
        # Update gates start out remembering for a few tokens up to a few dozen.
        network.named["gate_bias"][: shape.width, 0] = np.linspace(0, 3, shape.width)
        by_class = frequencies.reshape(shape.classes, shape.class_size, 1)
        network.named["class_bias"][:] = np.log(by_class.sum(axis=1) / by_class.sum())
        network.named["member_bias"][:] = np.log(
            by_class / by_class.sum(axis=1, keepdims=True)
        )
        return network

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The natural log-probability of each whole document; `offsets` mark them in `symbols`."""
        lengths = np.diff(offsets)
        lanes, starts = _pack_lanes(lengths)
        place = np.arange(len(symbols)) + np.repeat(
            starts - offsets[:-1], lengths
        ), np.repeat(lanes, lengths)
        targets = np.full(
            (place[0].max() + 1, lanes.max() + 1), END_SYMBOL, symbols.dtype
        )
        targets[place] = symbols
        inputs = np.vstack([np.full_like(targets[:1], END_SYMBOL), targets[:-1]])
        scores = np.empty(targets.shape, self.vector.dtype)
        for window, trace in self._windows(inputs):
            scores[window] = self._predict(
                trace.outputs(), targets[window].ravel()
            ).reshape(-1, scores.shape[1])
        return np.add.reduceat(scores[place], offsets[:-1], dtype=np.float64)

    def trained(self, symbols: np.ndarray, learning_rate: float) -> "Gru":
        """A copy after one pass of Adam over consecutive documents, at a rate that falls to zero."""
        network = Gru(self.shape, self.vector.copy())
        lanes = int(
            np.clip(len(symbols) // (self.shape.window * _MIN_UPDATES), 1, _MAX_LANES)
        )
        stream = np.resize(symbols, -(-len(symbols) // lanes) * lanes)
        inputs, targets = (
            part.reshape(lanes, -1).T.copy() for part in (np.roll(stream, 1), stream)
        )
        inputs[0, 0] = END_SYMBOL
        (fast, slow), momentum, variance = _ADAM_BETAS, 0, 0
        for update, (window, trace) in enumerate(network._windows(inputs), start=1):
            gradient = network._gradient(trace, targets[window])
            momentum = fast * momentum + (1 - fast) * gradient
            variance = slow * variance + (1 - slow) * (gradient * gradient + 1e-12)
            rate = learning_rate * (1 - window.start / len(inputs))
            network.vector -= (
                rate
                * (1 - slow**update) ** 0.5
                / (1 - fast**update)
                * momentum
                / np.sqrt(variance)
            )
        return network

    def _windows(self, inputs: np.ndarray) -> Iterator[tuple[slice, "_Trace"]]:
        state = np.zeros((self.shape.width, inputs.shape[1]), self.vector.dtype)
        for window in batch_slices(len(inputs), self.shape.window):
            trace = self._recur(inputs[window], state)
            state = trace.states[-1]
            yield window, trace

    def _recur(self, inputs: np.ndarray, state: np.ndarray) -> "_Trace":
        width, weights = self.shape.width, self.named
        embedded = weights["embedding"].take(inputs, axis=1).transpose(1, 0, 2)
        gates = weights["input_weights"] @ embedded
        gates += weights["gate_bias"]
        continues = (inputs != END_SYMBOL).astype(state.dtype)
        trace = _Trace(
            inputs,
            continues,
            embedded,
            gates,
            *np.empty((3, *embedded.shape), state.dtype)
        )
        for time, gate in enumerate(gates):
            previous = np.multiply(state, continues[time], out=trace.previous[time])
            recalled = weights["state_weights"] @ previous
            switches = gate[: 2 * width]
            candidate = gate[2 * width :]
            switches += recalled[: 2 * width]
            _sigmoid_in_place(switches)
            trace.recalled[time] = recalled[2 * width :]
            candidate += switches[width:] * trace.recalled[time]
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate,
                switches[:width] * (previous - candidate),
                out=trace.states[time],
            )
        return trace

    def _predict(
        self, outputs: np.ndarray, targets: np.ndarray, slopes: dict | None = None
    ) -> np.ndarray:
        """log P(class) + log P(member | class) of each target, given its row of `outputs`.

        With `slopes`, the gradient of the summed loss is stored there, and that of `outputs` is returned.
        """
        weights, size = self.named, self.shape.class_size
        order = np.argsort(targets, kind="stable")
        outputs, (classes, members) = outputs[order], np.divmod(targets[order], size)
        parts = list(
            slices_from_offsets(
                np.searchsorted(classes, np.arange(self.shape.classes + 1))
            )
        )
        class_logits = weights["class_weights"] @ outputs.T + weights["class_bias"]
        member_logits = np.empty((size, len(order)), outputs.dtype)
        for group, part in enumerate(parts):
            member_logits[:, part] = weights["member_weights"][group] @ outputs[part].T
            member_logits[:, part] += weights["member_bias"][group]
        if slopes is None:
            result = _log_softmax_at(class_logits, classes) + _log_softmax_at(
                member_logits, members
            )
        else:
            class_errors = _cross_entropy_grad(class_logits, classes)
            member_errors = _cross_entropy_grad(member_logits, members)
            slopes["class_weights"][:] = class_errors @ outputs
            slopes["class_bias"][:, 0] = class_errors.sum(axis=1)
            result = class_errors.T @ weights["class_weights"]
            for group, part in enumerate(parts):
                slopes["member_weights"][group] = member_errors[:, part] @ outputs[part]
                slopes["member_bias"][group, :, 0] = member_errors[:, part].sum(axis=1)
                result[part] += (
                    member_errors[:, part].T @ weights["member_weights"][group]
                )
        in_order = np.empty_like(result)
        in_order[order] = result
        return in_order

    def _gradient(self, trace: "_Trace", targets: np.ndarray) -> np.ndarray:
        """The gradient of a window's mean loss, by backpropagation through that window alone."""
        width, weights = self.shape.width, self.named
        gradient = Gru(self.shape, np.zeros_like(self.vector))
        slopes = gradient.named
        from_outputs = self._predict(trace.outputs(), targets.ravel(), slopes).reshape(
            *targets.shape, width
        )
        by_gate = np.empty_like(trace.gates)
        from_later = np.zeros_like(trace.states[0])
        for time in reversed(range(len(targets))):
            update, reset, candidate = trace.gates[time].reshape(3, width, -1)
            by_update, by_reset, by_candidate = by_gate[time].reshape(3, width, -1)
            by_state = from_later + from_outputs[time].T
            renewed = by_state * (1 - update)
            np.multiply(renewed, 1 - candidate * candidate, out=by_candidate)
            np.multiply(
                renewed * update, trace.previous[time] - candidate, out=by_update
            )
            through_reset = by_candidate * reset
            np.multiply(through_reset * trace.recalled[time], 1 - reset, out=by_reset)
            by_recalled = np.concatenate([by_gate[time, : 2 * width], through_reset])
            slopes["state_weights"] += by_recalled @ trace.previous[time].T
            from_later = (
                by_state * update + weights["state_weights"].T @ by_recalled
            ) * trace.continues[time]
        slopes["gate_bias"][:, 0] = by_gate.sum(axis=0).sum(axis=1)
        slopes["input_weights"][:] = (by_gate @ trace.embedded.transpose(0, 2, 1)).sum(
            axis=0
        )
        by_embedded = (
            (weights["input_weights"].T @ by_gate).transpose(1, 0, 2).reshape(width, -1)
        )
        inputs = trace.inputs.ravel().astype(np.intp)
        slopes["embedding"][:] = [
            np.bincount(inputs, row, self.shape.symbols) for row in by_embedded
        ]
        return gradient.vector / targets.size


@dataclass(frozen=True)
class _Trace:
    """What a window's forward pass leaves for the backward pass, with time on the first axis."""

    inputs: np.ndarray
    continues: np.ndarray
    embedded: np.ndarray
    gates: np.ndarray
    previous: np.ndarray
    recalled: np.ndarray
    states: np.ndarray

    def outputs(self) -> np.ndarray:
        """The states as one row per token."""
        return self.states.transpose(0, 2, 1).reshape(self.inputs.size, -1)


def _pack_lanes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A lane and a start for each document, such that the lanes end at about the same time."""
    lane_count = min(_MAX_LANES, -(-int(lengths.sum()) // int(lengths.max())))
    ends = [(0, lane) for lane in range(lane_count)]
    lanes, starts = np.empty((2, len(lengths)), np.int64)
    for document in np.argsort(-lengths, kind="stable").tolist():
        start, lane = ends[0]
        lanes[document], starts[document] = lane, start
        heapq.heapreplace(ends, (start + int(lengths[document]), lane))
    return lanes, starts


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5


def _log_softmax_at(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=0)
    picked = logits[chosen, np.arange(len(chosen))]
    return picked - np.log(np.exp(logits, out=logits).sum(axis=0))


def _cross_entropy_grad(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The gradient of the cross-entropy by the logits, which it overwrites."""
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=0)
    logits[chosen, np.arange(len(chosen))] -= 1
    return logits
