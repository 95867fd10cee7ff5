"""A small feed-forward network with hand-written gradients, used inside Spark tasks.

Inputs optionally pass a feature-attention gate ``a = softmax(x G + g)`` that
rescales them (``F * a * x``); then ReLU (or tanh or sigmoid) hidden layers
with optional dropout; then a risk head (sigmoid, cross-entropy) and/or a
stay head (linear, squared error on a scaled target).  The gate is the
network's per-visit feature attention; the last hidden layer is its embedding.

Arrays may carry one more axis in front: a stack of networks of one shape, each with
rows of its own, takes its steps side by side.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

ACTIVATIONS = ("relu", "tanh", "sigmoid")


@dataclass(frozen=True)
class NetworkSpec:
    n_in: int
    hidden: tuple[int, ...] = (50, 50)
    activation: str = "relu"
    dropout: float = 0.0
    gate: bool = False
    risk_head: bool = True
    los_head: bool = False
    lr: float = 1e-3
    weight_decay: float = 0.0
    batch_size: int = 32
    seed: int = 7
    names: tuple[str, ...] = field(default_factory=tuple)

    def __post_init__(self):
        if self.activation not in ACTIVATIONS:
            raise ValueError(f"unknown activation {self.activation!r}; use one of {ACTIVATIONS}")
        if not (self.risk_head or self.los_head):
            raise ValueError("a network needs a risk head, a stay head, or both")


def init_params(spec: NetworkSpec) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(spec.seed)
    p: dict[str, np.ndarray] = {}
    if spec.gate:
        p["G"] = rng.normal(0, 0.01, (spec.n_in, spec.n_in))
        p["g"] = np.zeros(spec.n_in)
    prev = spec.n_in
    for i, h in enumerate(spec.hidden):
        p[f"W{i}"] = rng.normal(0, np.sqrt(2.0 / max(prev, 1)), (prev, h))
        p[f"b{i}"] = np.zeros(h)
        prev = h
    if spec.risk_head:
        p["Wr"] = rng.normal(0, np.sqrt(1.0 / max(prev, 1)), (prev, 1))
        p["br"] = np.zeros(1)
    if spec.los_head:
        p["Wl"] = rng.normal(0, np.sqrt(1.0 / max(prev, 1)), (prev, 1))
        p["bl"] = np.zeros(1)
    return p


def _act(z: np.ndarray, kind: str) -> np.ndarray:
    if kind == "relu":
        return np.maximum(z, 0.0)
    if kind == "tanh":
        return np.tanh(z)
    return 1.0 / (1.0 + np.exp(-z))


def _act_grad(z: np.ndarray, h: np.ndarray, kind: str) -> np.ndarray:
    if kind == "relu":
        return (z > 0).astype(z.dtype)
    if kind == "tanh":
        return 1.0 - h * h
    return h * (1.0 - h)


def _softmax(s: np.ndarray) -> np.ndarray:
    e = np.exp(s - s.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _turned(m: np.ndarray) -> np.ndarray:
    return np.swapaxes(m, -1, -2)


def _draws(rng: np.random.Generator | list[np.random.Generator], shape: tuple[int, ...]) -> np.ndarray:
    """Uniform numbers; each network of a stack has its own generator."""
    return np.stack([r.random(shape[1:]) for r in rng]) if isinstance(rng, list) else rng.random(shape)


def mean_loss(spec: NetworkSpec, p: dict[str, np.ndarray], x, y_risk, m_risk, y_los, m_los) -> float:
    """Loss of fixed weights, without dropout."""
    out, cache = forward(spec, p, x)
    return gradients(spec, p, out, cache, y_risk, m_risk, y_los, m_los)[0]


def forward(spec: NetworkSpec, p: dict[str, np.ndarray], x: np.ndarray, rng: np.random.Generator | list | None = None):
    """Outputs and the cache for :func:`gradients`; dropout applies only when ``rng`` is given."""
    cache: dict = {"x": x}
    if spec.gate:
        a = _softmax(x @ p["G"] + p["g"])
        cache["a"] = a
        h = spec.n_in * a * x
    else:
        h = x
    hs, zs, masks = [h], [], []
    for i in range(len(spec.hidden)):
        z = h @ p[f"W{i}"] + p[f"b{i}"]
        h = _act(z, spec.activation)
        if rng is not None and spec.dropout > 0:
            m = (_draws(rng, h.shape) >= spec.dropout) / (1.0 - spec.dropout)
            h = h * m
        else:
            m = None
        zs.append(z)
        hs.append(h)
        masks.append(m)
    cache.update(hs=hs, zs=zs, masks=masks)
    out = {"embedding": h}
    if spec.gate:
        out["attention"] = cache["a"]
    if spec.risk_head:
        logit = (h @ p["Wr"] + p["br"])[..., 0]
        out["logit"] = logit
        out["risk"] = 1.0 / (1.0 + np.exp(-np.clip(logit, -60, 60)))
    if spec.los_head:
        out["los"] = (h @ p["Wl"] + p["bl"])[..., 0]
    return out, cache


def gradients(spec, p, out, cache, y_risk, m_risk, y_los, m_los, rows: np.ndarray | None = None):
    """Mean loss over the batch and its gradient for every parameter.

    For a stack, ``rows`` is each network's number of rows, the rest of its batch being padding without labels.
    """
    n = max(len(cache["x"]), 1) if rows is None else rows[:, None]
    g: dict[str, np.ndarray] = {}

    def add(weight: str, bias: str, given: np.ndarray, d: np.ndarray) -> None:
        g[weight] = _turned(given) @ d
        g[bias] = d.sum(axis=-2).reshape(p[bias].shape)

    h = cache["hs"][-1]
    dh = np.zeros_like(h)
    loss = 0.0
    if spec.risk_head:
        r = np.clip(out["risk"], 1e-7, 1 - 1e-7)
        loss += float(np.sum(-(y_risk * np.log(r) + (1 - y_risk) * np.log(1 - r)) * m_risk / n))
        d = ((out["risk"] - y_risk) * m_risk / n)[..., None]
        add("Wr", "br", h, d)
        dh += d @ _turned(p["Wr"])
    if spec.los_head:
        diff = (out["los"] - y_los) * m_los
        loss += float(np.sum(diff * diff / n))
        d = (2.0 * diff / n)[..., None]
        add("Wl", "bl", h, d)
        dh += d @ _turned(p["Wl"])
    for i in reversed(range(len(spec.hidden))):
        if cache["masks"][i] is not None:
            dh = dh * cache["masks"][i]
        dz = dh * _act_grad(cache["zs"][i], _act(cache["zs"][i], spec.activation), spec.activation)
        add(f"W{i}", f"b{i}", cache["hs"][i], dz)
        dh = dz @ _turned(p[f"W{i}"])
    if spec.gate:
        x, a = cache["x"], cache["a"]
        da = spec.n_in * dh * x
        add("G", "g", x, a * (da - np.sum(da * a, axis=-1, keepdims=True)))
    return loss, g


class Adam:
    """Steps of Adam, with decoupled weight decay, over one task's batches."""

    def __init__(self, lr: float, weight_decay: float = 0.0):
        self.lr, self.weight_decay, self.steps = lr, weight_decay, 0
        self.mean: dict[str, np.ndarray] = {}
        self.square: dict[str, np.ndarray] = {}

    def step(self, p: dict[str, np.ndarray], g: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        """The weights after one step along the gradients ``g``."""
        b1, b2, eps = 0.9, 0.999, 1e-8
        self.steps += 1
        moved = {}
        for k, v in p.items():
            self.mean[k] = b1 * self.mean.get(k, 0.0) + (1 - b1) * g[k]
            self.square[k] = b2 * self.square.get(k, 0.0) + (1 - b2) * g[k] * g[k]
            mean, square = self.mean[k] / (1 - b1**self.steps), self.square[k] / (1 - b2**self.steps)
            moved[k] = v - self.lr * self.weight_decay * v - self.lr * mean / (np.sqrt(square) + eps)
        return moved

    def keep(self, count: int) -> None:
        """Go on with the first ``count`` networks of a stack."""
        for moments in (self.mean, self.square):
            moments.update({k: v[:count] for k, v in moments.items()})


def local_epoch(spec, p, x, y_risk, m_risk, y_los, m_los, sizes: np.ndarray, rngs: list[np.random.Generator]) -> np.ndarray:
    """One pass of mini-batch AdamW over each shard's rows, every shard from the given weights.

    The shards lie one after the other in the arrays and have ``sizes`` rows. Returns the flat sum of
    their new weights, each times its rows.
    """
    by_size = np.argsort(-sizes, kind="stable")  # shards that end early leave from the back of the stack
    starts, sizes, rngs = (np.cumsum(sizes) - sizes)[by_size], sizes[by_size], [rngs[i] for i in by_size]
    steps = -(-int(sizes[0]) // spec.batch_size)
    order = np.full((len(sizes), steps * spec.batch_size), -1)
    for i, (start, size) in enumerate(zip(starts, sizes)):
        order[i, :size] = start + rngs[i].permutation(size)
    stack = {k: np.repeat(v.reshape(1, -1, v.shape[-1]), len(sizes), axis=0) for k, v in p.items()}
    total, adam = {k: np.zeros_like(v) for k, v in p.items()}, Adam(spec.lr, spec.weight_decay)

    def leave(left: int) -> None:
        for k, v in stack.items():
            total[k] += np.tensordot(sizes[left : len(v)], v[left:], 1).reshape(total[k].shape)
            stack[k] = v[:left]
        adam.keep(left)

    for step in range(steps):
        at = step * spec.batch_size
        going = int((sizes > at).sum())
        if going < len(rngs):
            leave(going)
            rngs = rngs[:going]
        idx = order[:going, at : at + spec.batch_size]
        real = idx >= 0
        out, cache = forward(spec, stack, x[idx], rngs)
        _, g = gradients(
            spec, stack, out, cache, y_risk[idx], m_risk[idx] * real, y_los[idx], m_los[idx] * real, real.sum(axis=1)
        )
        stack = adam.step(stack, g)
    leave(0)
    return flatten(total)


def flatten(p: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([p[k].ravel() for k in sorted(p)])


def unflatten(template: dict[str, np.ndarray], flat: np.ndarray) -> dict[str, np.ndarray]:
    out, at = {}, 0
    for k in sorted(template):
        size = template[k].size
        out[k] = flat[at : at + size].reshape(template[k].shape)
        at += size
    return out
