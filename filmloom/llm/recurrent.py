"""A GRU language model (Cho et al. 2014) for next-word prediction with any vocabulary size.

The output is class-factored (Goodman 2001): one softmax predicts a class of units, and a second
predicts the unit within that class. Units that cover many words use a hierarchical softmax, a
binary tree that leads to the word's leaf (Morin and Bengio 2005). Branch weights and leaf
embeddings are stored in two hashed tables, so the model size is independent of the vocabulary size.

A token stores its unit in the low UNIT_BITS and its tree path in the higher bits: 0 for no path,
or a leading 1 followed by the branch decisions.

Sequences are batched in parallel lanes and processed one window of time steps at a time. The hidden
state carries over between windows, while gradients are truncated at window boundaries. The END unit
terminates a text and, as an input, resets the state, so multiple texts can be packed into one lane.
"""

import math
from typing import NamedTuple

import numpy as np

from filmloom.llm import ragged

END = 0
UNIT_BITS = 16
_MAX_LANES = 512
_MIN_UPDATES = 24
_SCORED_PER_WINDOW = 2**14
# Undamped, Adam would take a full step on a hashed row after a single occurrence. Requiring this
# much summed gradient for a half step keeps noise from rare words out of the shared rows.
_HASHED_DAMPING = 0.4


class NetworkShape(NamedTuple):
    classes: int = 32
    class_size: int = 32
    hidden: int = 16
    depth: int = 12
    hashed_rows: int = 2**13

    @property
    def units(self) -> int:
        return self.classes * self.class_size


def units_of(tokens: np.ndarray) -> np.ndarray:
    return tokens.astype(np.uint16)


def hash_to_row(keys: np.ndarray, n_rows: int) -> np.ndarray:
    """Map 32-bit keys to row indices using Fibonacci hashing."""
    hashes = keys.astype(np.uint32) * np.uint32(2654435761)
    return hashes.astype(np.int64) * n_rows >> 32


def branch_log_odds(leaf_mass: np.ndarray) -> np.ndarray:
    """Compute each internal node's right-branch log-odds from masses of shape (trees, leaves)."""
    log_odds = np.zeros(leaf_mass.shape, np.float32)
    mass = leaf_mass + 1e-9
    while width := mass.shape[1] // 2:
        left, right = mass[:, 0::2], mass[:, 1::2]
        log_odds[:, width : 2 * width], mass = np.log(right / left), left + right
    return log_odds


class Network:
    """A GRU whose weights are views of one flat ``vector``. Gate order: update, reset, candidate.

    ``odds`` holds the branch_log_odds of the trailing units that have a tree. It is not trained.
    """

    def __init__(
        self,
        shape: NetworkShape,
        vector: np.ndarray | None = None,
        odds: np.ndarray | None = None,
    ):
        classes, class_size, hidden, _, hashed_rows = shape
        param_shapes = [
            (shape.units, hidden),
            *((3, rows, hidden) for rows in (hidden, hidden, 1)),
            *((classes, columns) for columns in (hidden, 1)),
            *((classes, class_size, columns) for columns in (hidden, 1)),
            (2, hashed_rows, hidden),
        ]
        ends = np.cumsum([math.prod(dims) for dims in param_shapes])
        self.shape, self.odds = shape, odds
        self.vector = np.zeros(ends[-1], np.float32) if vector is None else vector
        views = [
            flat.reshape(dims)
            for flat, dims in zip(np.split(self.vector, ends), param_shapes)
        ]
        self.embedding, self.from_input, self.from_state, self.gate_bias = views[:4]
        self.class_weights, self.class_bias, self.unit_weights, self.unit_bias = views[
            4:8
        ]
        self.leaf_embedding, self.branch_weights = self.hashed = views[8]

    @classmethod
    def untrained(cls, shape: NetworkShape, unit_mass: np.ndarray) -> "Network":
        """Initialize a network to predict each unit in proportion to its mass, ignoring context."""
        network = cls(shape)
        rng = np.random.default_rng(0)
        for weights in (network.embedding, network.from_input, network.from_state):
            weights[:] = rng.normal(0, shape.hidden**-0.5, weights.shape)
        # Vary the update gate bias so that initial memory ranges from one step to dozens of steps.
        network.gate_bias[0] = np.linspace(-0.5, 1.5, shape.hidden)
        mass = np.maximum(unit_mass, 1e-9).reshape(network.unit_bias.shape)
        network.class_bias[:] = np.log(mass.sum(axis=1) / mass.sum())
        network.unit_bias[:] = np.log(mass / mass.sum(axis=1, keepdims=True))
        return network

    def log_likelihoods(
        self, tokens: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the natural log-probability of each text's units and each token's log ratio.

        Every text must end with END. The ratio is the probability of the token's leaf within its
        unit given the context, divided by its count-based prior.
        """
        inputs = np.roll(tokens, 1)
        starts = ragged.start_offsets(lengths)
        log_ratios = np.zeros(len(tokens), self.vector.dtype)
        totals = np.zeros(len(lengths))
        longest_first = np.argsort(-lengths, kind="stable")
        for batch_start in range(0, len(lengths), _MAX_LANES):
            text_ids = longest_first[batch_start : batch_start + _MAX_LANES]
            offset = 0
            state = self.blank_state(len(text_ids))
            while len(text_ids):
                n_steps = min(
                    _SCORED_PER_WINDOW // len(text_ids), lengths[text_ids[0]] - offset
                )
                steps = offset + np.arange(n_steps)[:, None]
                is_valid = steps < lengths[text_ids]
                positions = starts[text_ids] + steps
                states = self._forward(inputs.take(positions, mode="clip"), state)
                targets = np.where(is_valid, tokens.take(positions, mode="clip"), END)
                log_probs, _ = self._predict(states, units_of(targets))
                log_ratios[positions[is_valid]] = self._descend(states, targets)[0][
                    is_valid
                ]
                totals[text_ids] += np.where(is_valid, log_probs, 0).sum(
                    axis=0, dtype=float
                )
                offset += n_steps
                text_ids = text_ids[lengths[text_ids] > offset]
                state = states[-1, : len(text_ids)]
        return totals, log_ratios

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of a (steps, lanes) window's summed loss, and the final state."""
        grad = Network(self.shape, np.zeros_like(self.vector))
        tape = []
        states = self._forward(inputs, state, tape)
        _, d_states = self._predict(states, units_of(targets), grad)
        d_states += self._descend(states, targets, grad)[1]

        d_input_proj, d_state = np.empty((3, *states.shape), states.dtype), 0
        state_weights_t = self.from_state.transpose(0, 2, 1).copy()
        for step, (h_prev, (update, reset), state_proj, candidate) in reversed(
            [*enumerate(tape)]
        ):
            d_state = d_state + d_states[step]
            d_carry = d_state * update
            d_candidate = d_state - d_carry
            d_candidate_preact = d_candidate * (1 - candidate * candidate)
            d_gates = d_input_proj[:, step]
            np.multiply(d_candidate * (h_prev - candidate), 2 * update, out=d_gates[0])
            np.multiply(d_candidate_preact, reset, out=d_gates[2])
            np.multiply(d_gates[2] * state_proj, 2 - 2 * reset, out=d_gates[1])
            grad.from_state += h_prev.T @ d_gates
            d_state = d_carry + (d_gates @ state_weights_t).sum(axis=0)
            d_state[inputs[step] == END] = 0
            d_gates[2] = d_candidate_preact

        d_input_proj, tokens = d_input_proj.reshape(3, inputs.size, -1), inputs.ravel()
        grad.gate_bias[:] = np.ones((1, inputs.size), states.dtype) @ d_input_proj
        grad.from_input[:] = self._embed(tokens).T @ d_input_proj
        d_embedded = sum(
            weights @ d.T for weights, d in zip(self.from_input, d_input_proj)
        )
        units = units_of(tokens).astype(np.intp)
        with_path = np.flatnonzero(tokens >> UNIT_BITS)
        rows = hash_to_row(tokens[with_path], self.shape.hashed_rows)
        for col, d_col in enumerate(d_embedded):
            grad.embedding[:, col] = np.bincount(units, d_col, self.shape.units)
            grad.leaf_embedding[:, col] = np.bincount(
                rows, d_col[with_path], self.shape.hashed_rows
            )
        return grad.vector, states[-1]

    def blank_state(self, n_lanes: int) -> np.ndarray:
        return np.zeros((n_lanes, self.shape.hidden), self.vector.dtype)

    def _embed(self, tokens: np.ndarray) -> np.ndarray:
        vectors = self.embedding.take(units_of(tokens), axis=0)
        with_path = np.flatnonzero(tokens >> UNIT_BITS)
        rows = hash_to_row(tokens[with_path], self.shape.hashed_rows)
        vectors[with_path] += self.leaf_embedding.take(rows, axis=0)
        return vectors

    def _forward(self, inputs: np.ndarray, state: np.ndarray, tape: list | None = None):
        """Return each step's state. If given, ``tape`` records activations for backpropagation."""
        input_projs = self._embed(inputs.ravel()) @ self.from_input + self.gate_bias
        input_projs = input_projs.reshape(3, *inputs.shape, -1)
        states = np.empty((len(inputs), *state.shape), state.dtype)
        for step, tokens in enumerate(inputs):
            h_prev = state.copy()
            h_prev[tokens == END] = 0
            input_proj = input_projs[:, step]
            state_proj = h_prev @ self.from_state
            gates, candidate = input_proj[:2], input_proj[2]
            gates += state_proj[:2]
            # Compute sigmoid(2x) as (tanh(x) + 1) / 2 to avoid overflow.
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[1] * state_proj[2]
            np.tanh(candidate, out=candidate)
            state = np.add(candidate, gates[0] * (h_prev - candidate), out=states[step])
            if tape is not None:
                tape.append((h_prev, gates, state_proj[2], candidate))
        return states

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, grad: "Network | None" = None
    ):
        """Return target log-probabilities and, given a ``grad`` to fill, the state gradients."""
        order = np.argsort(targets.ravel(), kind="stable")
        hidden = states.reshape(targets.size, -1).take(order, axis=0)
        classes, members = np.divmod(targets.ravel()[order], self.shape.class_size)
        bounds = np.searchsorted(classes, np.arange(self.shape.classes + 1))

        d_layer = grad and (grad.class_weights, grad.class_bias)
        log_probs, d_hidden = _softmax(
            self.class_weights, self.class_bias, hidden, classes, d_layer
        )
        for c in np.flatnonzero(np.diff(bounds)):
            rows = slice(bounds[c], bounds[c + 1])
            d_layer = grad and (grad.unit_weights[c], grad.unit_bias[c])
            layer = self.unit_weights[c], self.unit_bias[c]
            unit_log_probs, d_unit_hidden = _softmax(
                *layer, hidden[rows], members[rows], d_layer
            )
            log_probs[rows] += unit_log_probs
            if grad:
                d_hidden[rows] += d_unit_hidden

        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        d_states = grad and d_hidden.take(inverse_order, axis=0).reshape(states.shape)
        return log_probs[inverse_order].reshape(targets.shape), d_states

    def _descend(
        self, states: np.ndarray, targets: np.ndarray, grad: "Network | None" = None
    ):
        """Return target leaf log ratios and, given a ``grad`` to fill, the state gradients."""
        log_ratios = np.zeros(targets.shape, states.dtype)
        d_states = grad and np.zeros_like(states)
        has_path = targets >> UNIT_BITS > 0
        if not has_path.any():
            return log_ratios, d_states
        tokens = targets[has_path].astype(np.int32)[:, None]
        hidden = states[has_path]
        depth = self.shape.depth
        n_rows = self.shape.hashed_rows
        paths = tokens >> UNIT_BITS >> np.arange(depth, dtype=np.int32)
        tree = units_of(tokens).astype(np.int32) - (self.shape.units - len(self.odds))
        nodes = (tree << depth) + (paths >> 1)
        sign = (2 * (paths & 1) - 1).astype(states.dtype)
        rows = hash_to_row(nodes, n_rows)
        prior = self.odds.take(nodes)
        weights = self.branch_weights.take(rows, axis=0)
        log_probs = _log_sigmoid(
            sign * (prior + np.einsum("ndh,nh->nd", weights, hidden))
        )
        log_ratios[has_path] = (log_probs - _log_sigmoid(sign * prior)).sum(axis=1)
        if grad:
            d_logits = sign * (np.exp(log_probs) - 1)
            d_states[has_path] = (d_logits[:, None] @ weights)[:, 0]
            for d_col, h_col in zip(grad.branch_weights.T, hidden.T):
                d_col[:] = np.bincount(
                    rows.ravel(), (d_logits * h_col[:, None]).ravel(), n_rows
                )
        return log_ratios, d_states


def _log_sigmoid(values: np.ndarray) -> np.ndarray:
    return np.minimum(values, 0) - np.log(1 + np.exp(-np.abs(values)))


def _softmax(weights, bias, hidden, targets, d_layer):
    """Evaluate a softmax layer, writing its weight and bias gradients to ``d_layer`` if given."""
    scores = weights @ hidden.T
    scores += bias
    scores -= scores.max(axis=0)
    target_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    log_probs = scores.ravel()[target_indices]
    normalizer = np.exp(scores, out=scores).sum(axis=0)
    log_probs -= np.log(normalizer)
    if not d_layer:
        return log_probs, None
    scores *= 1 / normalizer
    scores.ravel()[target_indices] -= 1
    d_layer[0][:], d_layer[1][:] = scores @ hidden, scores.sum(axis=1, keepdims=True)
    return log_probs, scores.T @ weights


class Trainer:
    """Train a network in place using truncated backpropagation through time and Adam."""

    def __init__(self, network: Network, learning_rate: float, window: int):
        self.network = network
        self.learning_rate = learning_rate
        self.window = window
        self._mean, self._square = np.zeros(
            (2, len(network.vector)), network.vector.dtype
        )
        self._updates = 0
        self._damping = Network(network.shape, np.full_like(network.vector, 1e-6))

    def learn(self, tokens: np.ndarray) -> None:
        """Run one training pass over concatenated texts; the last lane wraps to the start."""
        n_lanes = int(
            np.clip(len(tokens) // (self.window * _MIN_UPDATES), 1, _MAX_LANES)
        )
        layout = n_lanes, math.ceil(len(tokens) / n_lanes)
        inputs, targets = (
            np.resize(t, layout).T.copy() for t in (np.roll(tokens, 1), tokens)
        )
        self._damping.hashed[:] = _HASHED_DAMPING / (self.window * n_lanes)
        state = self.network.blank_state(n_lanes)
        for start in range(0, len(inputs), self.window):
            steps = slice(start, start + self.window)
            grad, state = self.network.gradient(inputs[steps], targets[steps], state)
            self._update(grad / (self.window * n_lanes))

    def _update(self, grad: np.ndarray) -> None:
        grad /= max(1.0, float(np.linalg.norm(grad)))
        self._updates += 1
        self._mean += 0.1 * (grad - self._mean)
        self._square += 0.01 * (grad * grad - self._square)
        rate = (
            self.learning_rate
            * math.sqrt(1 - 0.99**self._updates)
            / (1 - 0.9**self._updates)
        )
        self.network.vector -= (
            rate * self._mean / (np.sqrt(self._square) + self._damping.vector)
        )
