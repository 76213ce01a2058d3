"""A small gated recurrent language model in numpy.

It predicts one of 256 units, each a frequent word or a bin of rarer ones.  The
output is factored: first one of 16 classes, then one of the class's 16 units.
"""

from __future__ import annotations

import heapq

import numpy as np

CLASSES, MEMBERS = 16, 16
UNITS = CLASSES * MEMBERS
_HIDDEN = 8
_LANES, _STEPS = 1024, 16

Weights = dict[str, np.ndarray]


def initial_weights(counts: np.ndarray) -> Weights:
    """Small random weights, with output biases that give each unit its share of ``counts``."""
    rng = np.random.default_rng(9)
    p = (counts + 1.0).reshape(CLASSES, MEMBERS)
    shapes = {"input": (UNITS, 3 * _HIDDEN), "state": (_HIDDEN, 3 * _HIDDEN), "class": (_HIDDEN, CLASSES), "member": (CLASSES, _HIDDEN, MEMBERS)}
    weights = {k: rng.normal(0, 0.3 if k == "state" else 0.1, s).astype(np.float32) for k, s in shapes.items()}
    weights["class_bias"] = np.log(p.sum(1) / p.sum()).astype(np.float32)
    weights["member_bias"] = np.log(p / p.sum(1, keepdims=True)).astype(np.float32)
    return weights


def _step(w: Weights, before: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step for all lanes: the new state, and what the gradient needs."""
    x, s = w["input"][before], h @ w["state"]
    # The logistic function by way of tanh, which is the faster of the two.
    gates = x[:, :2 * _HIDDEN] + s[:, :2 * _HIDDEN]
    gates *= 0.5
    np.tanh(gates, gates)
    gates += 1
    gates *= 0.5
    keep, reset, s = gates[:, :_HIDDEN], gates[:, _HIDDEN:], s[:, 2 * _HIDDEN:]
    new = reset * s
    new += x[:, 2 * _HIDDEN:]
    np.tanh(new, new)
    after = h - new
    after *= keep
    after += new
    return after, keep, reset, s, new


def _softmax(x: np.ndarray, target: np.ndarray, with_gradient: bool) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of each row's target, and its gradient by the inputs."""
    # States lie between -1 and 1, so the inputs stay far from what exp can't hold.
    at = np.arange(len(x)) * x.shape[1] + target
    found = x.ravel()[at]
    e = np.exp(x, x)
    total = e @ np.ones(x.shape[1], x.dtype)
    found -= np.log(total)
    if with_gradient:
        e *= (-1 / total)[:, None]
        e.ravel()[at] += 1
    return found, e


def _output(w: Weights, h: np.ndarray, unit: np.ndarray, gradient: Weights | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of each unit after its state; adds to ``gradient`` and returns that of the states if asked to."""
    group, member = unit // MEMBERS, unit % MEMBERS
    found, e = _softmax(h @ w["class"] + w["class_bias"], group, gradient is not None)
    back = None
    if gradient is not None:
        gradient["class"] += h.T @ e
        gradient["class_bias"] += e.sum(0)
        back = e @ w["class"].T
    order = np.argsort(group, kind="stable")
    for c, rows in enumerate(np.split(order, np.searchsorted(group[order], np.arange(1, CLASSES)))):
        if len(rows):
            states = h[rows]
            log_p, e = _softmax(states @ w["member"][c] + w["member_bias"][c], member[rows], gradient is not None)
            found[rows] += log_p
            if gradient is not None:
                gradient["member"][c] += states.T @ e
                gradient["member_bias"][c] += e.sum(0)
                back[rows] += e @ w["member"][c].T
    return found, back


def _window_gradient(w: Weights, before: np.ndarray, unit: np.ndarray, first: np.ndarray, h: np.ndarray) -> tuple[Weights, np.ndarray]:
    """Gradient of one window's log-probability by back-propagation through its steps, and the last state."""
    kept, states = [], []
    for t in range(len(unit)):
        h = h * ~first[t][:, None]
        out = _step(w, before[t], h)
        kept.append((h, *out[1:]))
        h = out[0]
        states.append(h)
    gradient = {k: np.zeros_like(v) for k, v in w.items()}
    _, back = _output(w, np.concatenate(states), unit.ravel(), gradient)
    back = back.reshape(len(unit), -1, _HIDDEN)
    inputs = np.empty((*unit.shape, 3 * _HIDDEN), np.float32)
    into = np.zeros_like(h)
    for t in reversed(range(len(unit))):
        old, keep, reset, s, new = kept[t]
        d = back[t] + into
        d_new = d * (1 - keep) * (1 - new * new)
        inputs[t, :, :_HIDDEN] = d * (old - new) * keep * (1 - keep)
        inputs[t, :, _HIDDEN:2 * _HIDDEN] = d_new * s * reset * (1 - reset)
        inputs[t, :, 2 * _HIDDEN:] = d_new
        d_state = inputs[t].copy()
        d_state[:, 2 * _HIDDEN:] *= reset
        gradient["state"] += old.T @ d_state
        into = (d * keep + d_state @ w["state"].T) * ~first[t][:, None]
    order = np.argsort(before.ravel(), kind="stable")
    seen = before.ravel()[order]
    starts = np.flatnonzero(np.diff(seen, prepend=-1))
    gradient["input"][seen[starts]] = np.add.reduceat(inputs.reshape(-1, 3 * _HIDDEN)[order], starts)
    return gradient, h


def train(w: Weights, units: np.ndarray, first: np.ndarray, rate: float) -> Weights:
    """One pass of truncated back-propagation over a stream of units; ``first`` marks where texts begin.

    The stream is read in parallel lanes.  A lane's state is carried from window
    to window and cleared where a text begins.
    """
    w = {k: v.copy() for k, v in w.items()}
    lanes = max(1, min(_LANES, len(units) // (4 * _STEPS)))
    length = len(units) // lanes
    if not length:
        return w
    rows = units[:lanes * length].reshape(lanes, length).T
    # Before a text stands the end of another, which is unit 0.
    before = np.where(first, 0, np.concatenate([[0], units[:-1]]))[:lanes * length].reshape(lanes, length).T
    begins = first[:lanes * length].reshape(lanes, length).T
    mean = {k: np.zeros_like(v) for k, v in w.items()}
    square = {k: np.zeros_like(v) for k, v in w.items()}
    h = np.zeros((lanes, _HIDDEN), np.float32)
    for n, t in enumerate(range(0, length, _STEPS), 1):
        part = slice(t, t + _STEPS)
        gradient, h = _window_gradient(w, before[part], rows[part], begins[part], h)
        for k, g in gradient.items():
            g /= rows[part].size
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            w[k] += rate * (mean[k] / (1 - 0.9**n)) / (np.sqrt(square[k] / (1 - 0.99**n)) + 1e-6)
    return w


def log_likelihood(w: Weights, units: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Natural log-probability of each whole text; text ``i`` has ``units[bounds[i]:bounds[i + 1]]``.

    Texts are laid end to end in lanes of about equal length, and every text's
    state is carried from its first unit to its last.
    """
    sizes = np.diff(bounds)
    total = np.zeros(len(sizes))
    if not len(units):
        return total
    lanes = [(0, i) for i in range(max(1, len(units) // int(sizes.max())))]
    places = np.zeros(len(sizes), np.int64)
    lane_of = np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        used, lane = lanes[0]
        places[i], lane_of[i] = used, lane
        heapq.heapreplace(lanes, (used + int(sizes[i]), lane))
    n, length = len(lanes), max(lanes)[0]
    text = np.repeat(np.arange(len(sizes)), sizes)
    at = (places - bounds[:-1])[text] + np.arange(len(units))
    grid = np.zeros((length, n), np.int32)
    before = np.zeros((length, n), np.int32)
    owner = np.full((length, n), len(sizes), np.int32)
    grid[at, lane_of[text]] = units
    owner[at, lane_of[text]] = text
    before[1:] = np.where(owner[1:] == owner[:-1], grid[:-1], 0)
    begins = np.ones((length, n), bool)
    begins[1:] = owner[1:] != owner[:-1]
    total = np.zeros(len(sizes) + 1)
    h = np.zeros((n, _HIDDEN), np.float32)
    window = max(1, 8192 // n)
    for first in range(0, length, window):
        states = []
        for t in range(first, min(first + window, length)):
            h = _step(w, before[t], h * ~begins[t][:, None])[0]
            states.append(h)
        part = slice(first, first + len(states))
        found, _ = _output(w, np.concatenate(states), grid[part].ravel())
        total += np.bincount(owner[part].ravel(), found, len(total))
    return total[:-1]
