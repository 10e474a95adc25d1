"""A small gated recurrent network (Cho et al., 2014) with a class-factored softmax, in NumPy.

Token ids are assigned by descending frequency, and token `w` belongs to class `w // class_size`.
Token 0 ends a text and also starts the next. The id after the last vocabulary word represents all
rarer words and has its own class. Arrays have one column per token, keeping each gate contiguous.
"""

import math
from dataclasses import dataclass

import numpy as np

from stafftally.llm.arrays import lengths_to_offsets, concat_ranges

END_TOKEN_ID = 0
_SCORING_BATCH_SIZE = 4096


@dataclass(frozen=True)
class GRUConfig:
    """Network dimensions and training hyperparameters."""

    hidden: int = 16
    classes: int = 32
    class_size: int = 32
    window: int = 12  # backpropagation steps; the hidden state carries across windows
    lanes: int = 256  # maximum number of sequences trained in parallel (batch size)
    learning_rate: float = 0.02

    @property
    def rare(self) -> int:
        """The vocabulary size, which is also the id shared by all out-of-vocabulary words."""
        return self.classes * self.class_size

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Parameter shapes by name. Each output layer stores its biases in an extra column."""
        return {
            "embedding": (self.hidden, self.rare + 1),
            "from_input": (3 * self.hidden, self.hidden),
            "gate_bias": (3 * self.hidden, 1),
            "from_state": (3 * self.hidden, self.hidden),
            "to_class": (self.classes + 1, self.hidden + 1),
            "to_word": (self.classes, self.class_size, self.hidden + 1),
        }


def _log_softmax_with_grad(
    logits: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the target log probabilities and cross-entropy gradient. Overwrites `logits`."""
    columns = np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits[targets, columns]
    exp_sums = np.exp(logits, out=logits).sum(axis=0)
    logits *= 1 / exp_sums
    logits[targets, columns] -= 1
    return target_logits - np.log(exp_sums), logits


class Network:
    """A GRU whose parameters (or their gradients) are named views of one flat vector."""

    def __init__(self, architecture: GRUConfig, vector: np.ndarray | None = None):
        sizes = [math.prod(shape) for shape in architecture.shapes.values()]
        self.architecture = architecture
        self.vector = np.zeros(sum(sizes), np.float32) if vector is None else vector
        parts = np.split(self.vector, np.cumsum(sizes)[:-1])
        for (name, shape), part in zip(architecture.shapes.items(), parts):
            setattr(self, name, part.reshape(shape))

    def initialise(self, counts: np.ndarray) -> None:
        """Set small random weights, with output layers that match the unigram model of `counts`."""
        self.vector[:] = np.random.default_rng(0).normal(0, 0.2, len(self.vector))
        self.to_class[:], self.to_word[:] = 0, 0
        by_class = counts[:-1].reshape(self.to_word.shape[:2])
        self.to_word[..., -1] = np.log(by_class / by_class.sum(axis=1, keepdims=True))
        self.to_class[:, -1] = np.log(
            np.append(by_class.sum(axis=1), counts[-1]) / counts.sum()
        )

    def _step(self, input_proj: np.ndarray, state: np.ndarray):
        """Run one step on the projected input. Return the next state and a backward-pass cache."""
        size = len(state)
        state_proj = self.from_state @ state
        gates = 0.5 + 0.5 * np.tanh(input_proj[: 2 * size] + state_proj[: 2 * size])
        candidate = np.tanh(
            input_proj[2 * size :] + gates[size:] * state_proj[2 * size :]
        )
        next_state = candidate + gates[:size] * (state - candidate)
        return next_state, (state, gates, candidate, state_proj[2 * size :])

    def _output(
        self, states: np.ndarray, targets: np.ndarray, gradient: "Network | None" = None
    ):
        """Return each target's log probability and the gradient with respect to `states`.

        Output-layer gradients are written to `gradient`. Without it, the state gradient is None.
        """
        states = np.vstack([states, np.ones(len(targets), states.dtype)])
        classes, word_indices = np.divmod(targets, self.architecture.class_size)
        log_probs, class_grads = _log_softmax_with_grad(self.to_class @ states, classes)
        offsets = lengths_to_offsets(
            np.bincount(classes, minlength=len(self.to_class))
        )[:-1]
        order = np.argsort(classes.astype(np.uint16), kind="stable")[: offsets[-1]]
        spans = [
            (i, slice(*offsets[i : i + 2])) for i in np.flatnonzero(np.diff(offsets))
        ]
        grouped = states.take(order, axis=1)
        logits = np.empty((self.architecture.class_size, len(order)), states.dtype)
        for class_id, span in spans:
            logits[:, span] = self.to_word[class_id] @ grouped[:, span]
        word_log_probs, word_grads = _log_softmax_with_grad(logits, word_indices[order])
        log_probs[order] += word_log_probs
        if gradient is None:
            return log_probs, None
        gradient.to_class[:] = class_grads @ states.T
        state_grads = class_grads.T @ self.to_class
        for class_id, span in spans:
            gradient.to_word[class_id] = word_grads[:, span] @ grouped[:, span].T
            state_grads[order[span]] += word_grads[:, span].T @ self.to_word[class_id]
        return log_probs, state_grads.T[:-1]

    def backpropagate(self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray):
        """Return the loss, gradient and final state for a window with one row of ids per step."""
        size = len(state)
        gradient = Network(self.architecture, np.zeros_like(self.vector))
        embedded = self.embedding.take(inputs, axis=1)
        state_mask = (inputs != END_TOKEN_ID).astype(state.dtype)
        states, caches = np.empty_like(embedded), []
        for step in range(len(inputs)):
            input_proj = self.from_input @ embedded[:, step] + self.gate_bias
            state, cache = self._step(input_proj, state * state_mask[step])
            states[:, step] = state
            caches.append(cache)
        log_probs, token_grads = self._output(
            states.reshape(size, -1), targets.ravel(), gradient
        )

        token_grads = np.ascontiguousarray(token_grads).reshape(states.shape)
        state_grad = np.zeros_like(state)
        gate_grads = np.empty((3 * size, state.shape[1]), state.dtype)
        for step in reversed(range(len(inputs))):
            prev_state, gates, candidate, state_proj = caches[step]
            state_grad += token_grads[:, step]
            gate_grads[2 * size :] = (
                state_grad * (1 - gates[:size]) * (1 - candidate * candidate)
            )
            gate_grads[:size] = state_grad * (prev_state - candidate)
            gate_grads[size : 2 * size] = gate_grads[2 * size :] * state_proj
            gate_grads[: 2 * size] *= 2 * gates * (1 - gates)
            gradient.gate_bias += gate_grads.sum(axis=1, keepdims=True)
            gradient.from_input += gate_grads @ embedded[:, step].T
            token_grads[:, step] = self.from_input.T @ gate_grads
            gate_grads[2 * size :] *= gates[size:]
            gradient.from_state += gate_grads @ prev_state.T
            state_grad = (
                state_grad * gates[:size] + self.from_state.T @ gate_grads
            ) * state_mask[step]
        for row, row_grads in zip(gradient.embedding, token_grads):
            row[:] = np.bincount(inputs.ravel(), row_grads.ravel(), len(row))
        return -log_probs.sum(), gradient, state

    def log_likelihoods(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's natural log probability, carrying the state through the whole text.

        Texts are batched longest first, so the active sequences are always a prefix of the batch.
        """
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        starts = offsets[order]
        prev_ids = np.roll(ids, 1)
        step_offsets = lengths_to_offsets(n_active)
        state = np.zeros((self.architecture.hidden, len(lengths)), self.vector.dtype)
        totals, start = np.zeros(len(lengths)), 0
        while start < len(n_active):
            end = min(
                np.searchsorted(
                    step_offsets, step_offsets[start] + _SCORING_BATCH_SIZE
                ),
                len(n_active),
            )
            batch_sizes = n_active[start:end]
            seq_indices = concat_ranges(0, batch_sizes)
            positions = starts[seq_indices] + np.repeat(
                np.arange(start, end), batch_sizes
            )
            embedded = self.embedding.take(prev_ids[positions], axis=1)
            input_proj = self.from_input @ embedded + self.gate_bias
            states = []
            for offset, size in zip(
                lengths_to_offsets(batch_sizes).tolist(), batch_sizes.tolist()
            ):
                state, _ = self._step(
                    input_proj[:, offset : offset + size], state[:, :size]
                )
                states.append(state)
            log_probs, _ = self._output(np.hstack(states), ids[positions])
            totals[order[: batch_sizes[0]]] += np.bincount(seq_indices, log_probs)
            start = end
        return totals


class Trainer:
    """Truncated backpropagation through time, with Adam (Kingma and Ba, 2015)."""

    def __init__(self, network: Network, learning_rate: float):
        self.network = network
        self.learning_rate = learning_rate
        self.updates = 0
        self.mean = np.zeros_like(network.vector)
        self.square = np.zeros_like(network.vector)

    def learn(self, ids: np.ndarray) -> None:
        """Train for one pass over concatenated texts, wrapping around to pad the last sequence."""
        architecture = self.network.architecture
        batch_size = min(
            architecture.lanes, math.isqrt(len(ids) // architecture.window) + 1
        )
        shape = batch_size, -(-len(ids) // batch_size)
        inputs, targets = (np.resize(arr, shape).T for arr in (np.roll(ids, 1), ids))
        state = np.zeros((architecture.hidden, batch_size), np.float32)
        for start in range(0, len(inputs), architecture.window):
            window = slice(start, start + architecture.window)
            input_ids, target_ids = (
                np.ascontiguousarray(arr[window], int) for arr in (inputs, targets)
            )
            _, gradient, state = self.network.backpropagate(
                input_ids, target_ids, state
            )
            self._update(gradient.vector / (batch_size * architecture.window))

    def _update(self, gradient: np.ndarray) -> None:
        self.updates += 1
        # Add an epsilon so the moments of unused words don't decay into slow denormal numbers.
        gradient += 1e-15
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient * gradient - self.square)
        step_size = (
            self.learning_rate
            * math.sqrt(1 - 0.99**self.updates)
            / (1 - 0.9**self.updates)
        )
        self.network.vector -= step_size * self.mean / (np.sqrt(self.square) + 1e-4)
