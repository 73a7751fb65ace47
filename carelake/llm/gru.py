"""A small gated recurrent network over word classes, trained and run with numpy."""

from __future__ import annotations

import numpy as np

HIDDEN = 24
WINDOW = 32
PIECE = 1024


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def new_network(classes: int, hidden: int = HIDDEN, seed: int = 11) -> dict[str, np.ndarray]:
    """Random weights: input table, recurrent matrix, output matrix and output bias."""
    rng = np.random.default_rng(seed)
    shape = {"input": (classes, 3 * hidden), "state": (hidden, 3 * hidden), "output": (hidden, classes), "bias": (classes,)}
    return {k: (rng.standard_normal(s) * (0 if k == "bias" else hidden**-0.5)).astype(np.float32) for k, s in shape.items()}


def step(net: dict[str, np.ndarray], x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    """New states after reading one class each, and what the backward pass needs."""
    size = h.shape[1]
    into, from_h = net["input"][x], h @ net["state"]
    gates = _sigmoid(into[:, : 2 * size] + from_h[:, : 2 * size])
    keep, reset = gates[:, :size], gates[:, size:]
    fresh = np.tanh(into[:, 2 * size :] + reset * from_h[:, 2 * size :])
    return fresh + keep * (h - fresh), keep, reset, fresh, from_h[:, 2 * size :]


def log_probabilities(net: dict[str, np.ndarray], states: np.ndarray) -> np.ndarray:
    """Natural logarithms of the class probabilities after each state."""
    logits = states @ net["output"] + net["bias"]
    logits -= logits.max(axis=-1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=-1, keepdims=True))


def train(sequences: list[np.ndarray], classes: int, epochs: int = 4, rate: float = 0.01, start: dict[str, np.ndarray] | None = None) -> dict[str, np.ndarray]:
    """Fit the network to class sequences by backpropagation truncated to windows.

    Every sequence starts from class 0 and a zero state, which is carried from window to
    window; gradients stop at a window's start. Long sequences are learned whole, in pieces
    side by side: each later piece starts from the class before it and a zero state.
    ``start`` holds the weights to go on from.
    """
    net = {k: v.copy() for k, v in (start or new_network(classes)).items()}
    first, second = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    pieces = [s[a : a + PIECE] for s in sequences for a in range(0, len(s), PIECE)]
    if not pieces:
        return net
    before = np.array([s[a - 1] if a else 0 for s in sequences for a in range(0, len(s), PIECE)], np.int64)
    lengths = np.array([len(p) for p in pieces])
    flat, starts = np.concatenate(pieces), np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    before, lengths, starts = before[order], lengths[order], starts[order]
    ones, size, n = np.eye(classes, dtype=np.float32), net["state"].shape[0], 0
    for _ in range(epochs):
        h, x = np.zeros((len(order), size), np.float32), before
        for begin in range(0, lengths[0], WINDOW):
            steps = range(begin, min(begin + WINDOW, lengths[0]))
            live = np.searchsorted(-lengths, -np.array(steps), "left")
            tape, read, wanted = [], [], []
            for t, m in zip(steps, live):
                h, x = h[:m], x[:m]
                after, *rest = step(net, x, h)
                tape.append((h, after, *rest))
                read.append(x)
                h, x = after, flat[starts[:m] + t]
                wanted.append(x)
            states, wanted = np.concatenate([after for _, after, *_ in tape]), np.concatenate(wanted)
            error = states @ net["output"] + net["bias"]
            np.exp(error - error.max(axis=1, keepdims=True), out=error)
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(wanted)), wanted] -= 1
            from_output, ends = error @ net["output"].T, np.cumsum(live)
            to_input, to_state = (np.empty((len(wanted), 3 * size), np.float32) for _ in range(2))
            back = np.zeros((0, size), np.float32)
            for (old, _, keep, reset, fresh, recalled), m, end in zip(reversed(tape), live[::-1], ends[::-1]):
                into, state = to_input[end - m : end], to_state[end - m : end]
                later, back = back, from_output[end - m : end]
                back[: len(later)] += later
                to_fresh = back * (1 - keep) * (1 - fresh * fresh)
                into[:, :size] = back * (old - fresh) * keep * (1 - keep)
                into[:, size : 2 * size] = to_fresh * recalled * reset * (1 - reset)
                into[:, 2 * size :] = to_fresh
                state[:, : 2 * size] = into[:, : 2 * size]
                state[:, 2 * size :] = to_fresh * reset
                back = back * keep + state @ net["state"].T
            grads = {
                "input": ones[np.concatenate(read)].T @ to_input,
                "state": np.concatenate([old for old, *_ in tape]).T @ to_state,
                "output": states.T @ error,
                "bias": error.sum(axis=0),
            }
            n += 1
            for k, g in grads.items():
                g /= len(wanted)
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                net[k] -= (rate * (first[k] / (1 - 0.9**n)) / (np.sqrt(second[k] / (1 - 0.999**n)) + 1e-8)).astype(np.float32)
    return net


def score(net: dict[str, np.ndarray], classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Log10 probability of each row's whole class sequence, its state carried throughout."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = offsets[:-1][order], lengths[order]
    total = np.zeros(len(order))
    h = np.zeros((len(order), net["state"].shape[0]), np.float32)
    x = np.zeros(len(order), np.int64)
    longest = int(lengths[0]) if len(lengths) else 0
    for begin in range(0, longest, WINDOW):
        steps = range(begin, min(begin + WINDOW, longest))
        live = np.searchsorted(-lengths, -np.arange(begin, steps[-1] + 1), "left")
        h, x, states, wanted, rows = h[: live[0]], x[: live[0]], [], [], []
        for t, n in zip(steps, live):
            h, *_ = step(net, x[:n], h[:n])
            x = classes[starts[:n] + t]
            states.append(h)
            wanted.append(x)
            rows.append(np.arange(n))
        states, wanted, rows = np.concatenate(states), np.concatenate(wanted), np.concatenate(rows)
        for a in range(0, len(rows), 20_000):
            found = log_probabilities(net, states[a : a + 20_000])
            total[: live[0]] += np.bincount(rows[a : a + 20_000], found[np.arange(len(found)), wanted[a : a + 20_000]], live[0])
    out = np.empty(len(order))
    out[order] = total / np.log(10)
    return out
