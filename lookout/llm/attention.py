"""A small causal self-attention network over token ids, trained and applied in NumPy.

A position sees its own id, the id before it and, through one attention head,
everything earlier in its window.  From that the network mixes a number of
fixed distributions over the next id, so scoring an id costs a look-up per
distribution instead of a sum over the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

WINDOW = 64
OVERLAP = 12
WIDTH, KEYS, HIDDEN, PARTS = 16, 8, 32, 32
_SCALE = KEYS**-0.5
_BATCH = 32
_RATE = 0.015
_LATER_BATCH, _LATER_RATE = 64, 0.004  # of a network that is already trained


def new_network(vocabulary: int, seed: int = 7) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)

    def weights(*shape: int, spread: float | None = None) -> np.ndarray:
        return rng.normal(0, spread or shape[0] ** -0.5, shape).astype(np.float32)

    return {
        "own": weights(vocabulary, WIDTH, spread=0.3),
        "previous": weights(vocabulary, WIDTH, spread=0.3),
        "heads": weights(WIDTH, 2 * KEYS + WIDTH),
        "near": np.zeros(WINDOW, np.float32),
        "inner": weights(2 * WIDTH, HIDDEN),
        "inner0": np.zeros(HIDDEN, np.float32),
        "gate": weights(HIDDEN, PARTS),
        "gate0": np.zeros(PARTS, np.float32),
        "words": weights(vocabulary, PARTS, spread=0.5),
    }


_BACK = np.subtract.outer(np.arange(WINDOW), np.arange(WINDOW))


def _mask(near: np.ndarray) -> np.ndarray:
    """What is added to the attention scores: a learned term by distance, and nothing from later positions."""
    return np.where(_BACK >= 0, near[_BACK], np.float32(-1e9)).astype(np.float32)


def _softmax(x: np.ndarray, axis: int) -> np.ndarray:
    x = x - x.max(axis, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis, keepdims=True)
    return x


def _raised(x: np.ndarray) -> np.ndarray:
    """``exp(x)`` in place, within bounds that keep later products out of the tiny numbers that processors handle slowly."""
    np.clip(x, -30, 60, out=x)
    return np.exp(x, out=x)


def _total(rows: np.ndarray) -> np.ndarray:
    """The sum of all rows; for many short ones faster than ``sum(0)``."""
    return np.ones(len(rows), rows.dtype) @ rows


def _sums_by_id(ids: np.ndarray, rows: np.ndarray, vocabulary: int) -> np.ndarray:
    """The sum of the rows of each id."""
    small = ids.ravel().astype(np.min_scalar_type(vocabulary))  # short integers sort faster
    order = np.argsort(small, kind="stable")
    small = small[order]
    first = np.flatnonzero(np.r_[True, small[1:] != small[:-1]])
    sums = np.zeros((vocabulary, rows.shape[1]), rows.dtype)
    sums[small[first]] = np.add.reduceat(rows.take(order, 0), first, axis=0)
    return sums


def _step(net: dict, own: np.ndarray, previous: np.ndarray, target: np.ndarray, used: np.ndarray) -> tuple[float, dict]:
    """Mean loss of a batch of windows, and its gradient; ``used`` marks the positions that count."""
    n = own.size
    x = net["own"].take(own, 0) + net["previous"].take(previous, 0)
    heads = x @ net["heads"]
    q, k, v = heads[..., :KEYS], heads[..., KEYS : 2 * KEYS], heads[..., 2 * KEYS :]
    look = (q * _SCALE) @ k.swapaxes(1, 2)
    look += net["near"][np.maximum(_BACK, 0)]
    look = _raised(look)
    look *= _BACK >= 0
    look /= (look @ np.ones(WINDOW, look.dtype))[..., None]
    seen = look @ v
    both = np.concatenate([x, seen], 2).reshape(n, -1)
    hidden = both @ net["inner"]
    hidden += net["inner0"]
    np.maximum(hidden, 0, out=hidden)
    gate = hidden @ net["gate"]
    gate += net["gate0"]
    gate = _raised(gate)
    gate /= (gate @ np.ones(PARTS, gate.dtype))[:, None]
    table = _softmax(net["words"], 0)
    flat = target.ravel()
    share = table.take(flat, 0)
    share *= gate
    p = share @ np.ones(PARTS, share.dtype)
    weight = used.ravel().astype(np.float32) / max(int(used.sum()), 1)
    loss = -(np.log(p) * weight).sum()

    share *= (weight / p)[:, None]
    words = table * _total(share)
    words -= _sums_by_id(flat, share, len(words))
    to_gate = gate * weight[:, None]
    to_gate -= share
    to_hidden = to_gate @ net["gate"].T
    to_hidden *= hidden > 0
    to_both = (to_hidden @ net["inner"].T).reshape(*own.shape, -1)
    to_x, to_seen = to_both[..., :WIDTH], to_both[..., WIDTH:]
    to_score = to_seen @ v.swapaxes(1, 2)
    to_score -= np.einsum("bik,bik->bi", to_seen, seen)[..., None]
    to_score *= look
    to_heads = np.concatenate(
        [to_score @ k * _SCALE, to_score.swapaxes(1, 2) @ q * _SCALE, look.swapaxes(1, 2) @ to_seen], 2
    )
    to_x = (to_x + to_heads @ net["heads"].T).reshape(n, -1)
    gradient = {
        "heads": x.reshape(n, -1).T @ to_heads.reshape(n, -1),
        "near": np.bincount(np.maximum(_BACK, 0).ravel(), (to_score.sum(0) * (_BACK >= 0)).ravel(), WINDOW),
        "inner": both.T @ to_hidden,
        "inner0": _total(to_hidden),
        "gate": hidden.T @ to_gate,
        "gate0": _total(to_gate),
        "words": words,
    }
    for name, ids in (("own", own), ("previous", previous)):
        gradient[name] = _sums_by_id(ids, to_x, len(net[name]))
    return float(loss), gradient


def windows(ends: np.ndarray, overlap: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """First positions of overlapping windows over texts that stop at ``ends``, and where each begins to count.

    Every position counts in exactly one window, and except at the start of a
    text it has at least ``overlap`` (by default ``OVERLAP``) earlier ones there.
    """
    overlap = OVERLAP if overlap is None else overlap
    starts = np.r_[0, ends[:-1]]
    length = ends - starts
    more = np.maximum(-(-(length - WINDOW) // (WINDOW - overlap)), 0)
    number = np.where(length > 0, more + 1, 0)
    text = np.repeat(np.arange(len(ends)), number)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    return starts[text] + turn * (WINDOW - overlap), np.where(turn > 0, overlap, 0)


def _inputs(ids: np.ndarray, ends: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The id before every position and the one before that; a text begins after an end."""
    own = np.r_[end_id, ids[:-1]]
    previous = np.r_[end_id, end_id, ids[:-2]][: len(ids)]
    starts = np.r_[0, ends[:-1]]
    starts = starts[starts < ends]
    own[starts] = end_id
    previous[starts] = end_id
    previous[starts[starts + 1 < len(ids)] + 1] = end_id
    return own, previous


class Windows:
    """The windows over texts of ``ids`` that stop at ``ends``, each closed by ``end_id``, ready to be drawn."""

    def __init__(self, ids: np.ndarray, ends: np.ndarray, end_id: int, overlap: int | None = None):
        self.ids = ids
        self.own, self.previous = _inputs(ids, ends, end_id)
        self.begin, self.skip = windows(ends, overlap)
        self.stop = ends[np.searchsorted(ends, self.begin, "right")]

    def take(self, chosen: np.ndarray) -> tuple[np.ndarray, ...]:
        at = self.begin[chosen, None] + np.arange(WINDOW)
        used = (at < self.stop[chosen, None]) & (np.arange(WINDOW) >= self.skip[chosen, None])
        at = np.minimum(at, len(self.ids) - 1)
        return self.own[at], self.previous[at], self.ids[at], used


class Adam:
    """Changes a network in place, one batch of windows at a time."""

    def __init__(self, net: dict[str, np.ndarray]):
        self.net, self.steps = net, 0
        self.mean, self.square = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))

    def fit(self, batch: tuple[np.ndarray, ...], rate: float) -> None:
        self.steps += 1
        rate *= min(1, self.steps / 50) / (1 - 0.9**self.steps)
        scale = (1 - 0.99**self.steps) ** -0.5
        for k, g in _step(self.net, *batch)[1].items():
            mean, square = self.mean[k], self.square[k]
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            change = np.sqrt(square)
            change *= scale
            change += 1e-8
            np.divide(mean, change, out=change)
            change *= rate
            self.net[k] -= change


def train(ids: np.ndarray, ends: np.ndarray, vocabulary: int, end_id: int, steps: int = 2000, seed: int = 7) -> dict:
    """A new network trained on texts of ``ids`` that stop at ``ends``, each closed by ``end_id``."""
    net = new_network(vocabulary, seed)
    if not len(ids):
        return net
    rng = np.random.default_rng(seed)
    texts, adam = Windows(ids, ends, end_id), Adam(net)
    order = np.zeros(0, np.int64)
    for step in range(1, steps + 1):
        if len(order) < _BATCH:
            order = np.r_[order, rng.permutation(len(texts.begin))]
        chosen, order = order[:_BATCH], order[_BATCH:]
        adam.fit(texts.take(chosen), _RATE * (1 - step / (steps + 1)) ** 0.7)
    return net


def train_on(net: dict, parts: Iterable[tuple[np.ndarray, np.ndarray]], end_id: int, seed: int = 7) -> tuple[int, dict]:
    """A trained network after one pass over more texts, given in parts as ``ids, ends``; and the number of their ids."""
    rng = np.random.default_rng(seed)
    adam, n = Adam({k: v.copy() for k, v in net.items()}), 0
    for ids, ends in parts:
        texts = Windows(ids, ends, end_id, overlap=0)
        order = rng.permutation(len(texts.begin))
        for i in range(0, len(order), _LATER_BATCH):
            adam.fit(texts.take(order[i : i + _LATER_BATCH]), _LATER_RATE * (1 + adam.steps / 500) ** -0.7)
        n += len(ids)
    return n, adam.net


def to_vector(net: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([v.ravel() for v in net.values()])


def from_vector(vector: np.ndarray, vocabulary: int) -> dict[str, np.ndarray]:
    net, at = new_network(vocabulary), 0
    for name, v in net.items():
        net[name] = vector[at : at + v.size].reshape(v.shape).astype(np.float32)
        at += v.size
    return net


class Scorer:
    """Applies a trained network; everything that depends on one id alone is looked up."""

    def __init__(self, net: dict[str, np.ndarray], groups: np.ndarray):
        """``groups`` marks ids; their joint probability is returned beside that of each id."""
        first = np.concatenate([net["heads"], net["inner"][:WIDTH]], 1)
        first[:, :KEYS] *= _SCALE
        self.own, self.previous = net["own"] @ first, net["previous"] @ first
        self.own[:, -HIDDEN:] += net["inner0"]
        self.mask = _mask(net["near"])
        self.seen, self.gate, self.gate0 = net["inner"][WIDTH:], net["gate"], net["gate0"]
        self.table = _softmax(net["words"], 0)
        self.group = self.table[groups].sum(0)

    def _windows(self, own: np.ndarray, previous: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = self.own.take(own, 0)
        x += self.previous.take(previous, 0)
        look = x[..., :KEYS] @ x[..., KEYS : 2 * KEYS].swapaxes(1, 2)
        look += self.mask
        np.minimum(look, 60, out=look)
        np.exp(look, out=look)
        seen = look @ x[..., 2 * KEYS : 2 * KEYS + WIDTH]
        seen /= (look @ np.ones(WINDOW, look.dtype))[..., None]
        hidden = seen.reshape(-1, WIDTH) @ self.seen
        hidden += x[..., -HIDDEN:].reshape(-1, HIDDEN)
        np.maximum(hidden, 0, out=hidden)
        gate = hidden @ self.gate
        gate += self.gate0
        gate = _raised(gate)
        total = gate @ np.ones(PARTS, gate.dtype)
        p = np.einsum("nk,nk->n", gate, self.table.take(target.ravel(), 0))
        return p / total, (gate @ self.group) / total

    def score(self, ids: np.ndarray, ends: np.ndarray, end_id: int, at_once: int = 32) -> tuple[np.ndarray, np.ndarray]:
        """The probability of every id after those before it in its text, and that of any marked id in its place."""
        own, previous = _inputs(ids, ends, end_id) if len(ids) else (ids, ids)
        begin, skip = windows(ends)
        p, group = np.ones(len(ids), np.float32), np.ones(len(ids), np.float32)
        for k in range(0, len(begin), at_once):
            first = begin[k : k + at_once]
            at = first[:, None] + np.arange(WINDOW)
            stop = ends[np.searchsorted(ends, first, "right")]
            used = ((at < stop[:, None]) & (np.arange(WINDOW) >= skip[k : k + at_once, None])).ravel()
            at = np.minimum(at, len(ids) - 1)
            found = self._windows(own[at], previous[at], ids[at])
            p[at.ravel()[used]], group[at.ravel()[used]] = (f[used] for f in found)
        return p, group
