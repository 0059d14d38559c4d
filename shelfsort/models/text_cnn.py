"""Convolutional title network (Kim, 2014) as NumPy arrays: forward pass, gradients and Adam.

The network: a token embedding, convolutions of several widths with ReLU,
max-pooling over positions, dropout and one dense layer to the classes.  This
module is the per-task kernel only; Spark distributes training (see
``shelfsort.plans.text_cnn``) and scoring (``mapInPandas`` over Arrow batches).
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np

NEGLIGIBLE = 1e-15  # a gradient of this size moves a weight by less than its last digit


@dataclass
class Config:
    vocab_size: int  # number of ids, padding and unknown (0) included
    seq_len: int
    n_classes: int
    embed_dim: int = 128
    widths: tuple[int, ...] = (3, 4, 5)
    n_filters: int = 128
    keep_prob: float = 0.5
    l2: float = 0.0


@dataclass
class Params:
    embedding: np.ndarray
    conv_w: list[np.ndarray]  # per width: (width * embed_dim, n_filters), rows ordered (position, dim)
    conv_b: list[np.ndarray]
    dense_w: np.ndarray
    dense_b: np.ndarray

    def arrays(self) -> list[np.ndarray]:
        return [self.embedding, *self.conv_w, *self.conv_b, self.dense_w, self.dense_b]

    @staticmethod
    def from_arrays(arrays: list[np.ndarray], n_widths: int) -> "Params":
        e = arrays[0]
        cw = list(arrays[1:1 + n_widths])
        cb = list(arrays[1 + n_widths:1 + 2 * n_widths])
        return Params(e, cw, cb, arrays[1 + 2 * n_widths], arrays[2 + 2 * n_widths])


def init_params(cfg: Config, seed: int = 0) -> Params:
    """Embedding uniform in [-1, 1]; convolutions truncated normal 0.1 with bias 0.1; dense Xavier with bias 0.1."""
    rng = np.random.default_rng(seed)

    def trunc(shape, std):
        x = rng.normal(0.0, std, size=shape)
        bad = np.abs(x) > 2 * std
        while bad.any():
            x[bad] = rng.normal(0.0, std, size=bad.sum())
            bad = np.abs(x) > 2 * std
        return x.astype(np.float32)

    emb = rng.uniform(-1.0, 1.0, size=(cfg.vocab_size, cfg.embed_dim)).astype(np.float32)
    conv_w = [trunc((w * cfg.embed_dim, cfg.n_filters), 0.1) for w in cfg.widths]
    conv_b = [np.full(cfg.n_filters, 0.1, dtype=np.float32) for _ in cfg.widths]
    fan_in, fan_out = cfg.n_filters * len(cfg.widths), cfg.n_classes
    limit = np.sqrt(6.0 / (fan_in + fan_out))
    dense_w = rng.uniform(-limit, limit, size=(fan_in, fan_out)).astype(np.float32)
    dense_b = np.full(cfg.n_classes, 0.1, dtype=np.float32)
    return Params(emb, conv_w, conv_b, dense_w, dense_b)


def trim_padding(ids: np.ndarray, widths: tuple[int, ...]) -> np.ndarray:
    """Drop trailing columns that only repeat an all-padding window.

    Past a row's last non-zero id every window of width w is all padding and has
    the same activation, so keeping (longest effective length + widest filter)
    columns leaves every max-pooled value, and its first position, unchanged.
    """
    nonzero = ids != 0
    if not nonzero.any():
        effective = 0
    else:
        effective = int(ids.shape[1] - np.argmax(nonzero[:, ::-1], axis=1).min())
    keep = min(ids.shape[1], effective + max(widths))
    return ids[:, :keep]


def forward(p: Params, cfg: Config, ids: np.ndarray, rng: np.random.Generator | None = None):
    """Logits and a cache for the backward pass; dropout only when ``rng`` is given (training).

    A convolution over embeddings is a sum of one product per token of the window.  Each distinct token is multiplied
    once per batch, and windows add up the products of their tokens, one position after the other.  Behind its last
    token a row has only windows of padding, which are all alike: the first of them stands for all.
    """
    ids = trim_padding(np.minimum(ids, cfg.vocab_size - 1), cfg.widths)
    tokens, at = np.unique(ids, return_inverse=True)
    at = at.reshape(ids.shape)
    emb = p.embedding[tokens]
    # Rows by falling length, so that those with a window at a position are the first ones.
    lengths = np.where(ids != 0, np.arange(1, ids.shape[1] + 1), 0).max(axis=1, initial=0)
    by_length = np.argsort(-lengths, kind="stable")
    back = np.argsort(by_length)
    long_first = at[by_length]
    open_rows = np.searchsorted(-lengths[by_length], -np.arange(ids.shape[1]), side="right")
    pooled, firsts = [], []
    for w, cw, cb in zip(cfg.widths, p.conv_w, p.conv_b):
        products = [emb @ part for part in cw.reshape(w, cfg.embed_dim, -1)]
        best = np.full((len(ids), cw.shape[1]), -np.inf, dtype=cw.dtype)
        first = np.zeros(best.shape, dtype=np.int64)
        for t in range(ids.shape[1] - w + 1):
            n = open_rows[t]
            act = products[0][long_first[:n, t]]
            for j in range(1, w):
                act += products[j][long_first[:n, t + j]]
            better = act > best[:n]
            np.copyto(best[:n], act, where=better)
            np.copyto(first[:n], t, where=better)
        pooled.append(np.maximum(best[back] + cb, 0.0))
        firsts.append(first[back])
    h = np.concatenate(pooled, axis=1)
    mask = None
    if rng is not None:
        mask = (rng.random(h.shape) < cfg.keep_prob).astype(np.float32) / cfg.keep_prob
        h = h * mask
    logits = h @ p.dense_w + p.dense_b
    return logits, (tokens, at, emb, pooled, firsts, h, mask)


def softmax(logits: np.ndarray) -> np.ndarray:
    z = logits - logits.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def loss_and_grads(p: Params, cfg: Config, ids: np.ndarray, labels: np.ndarray, rng: np.random.Generator | None):
    """Mean cross-entropy (plus the optional L2 term of the dense layer) and its gradients."""
    logits, (tokens, at, emb, pooled, firsts, h, mask) = forward(p, cfg, ids, rng)
    n = len(labels)
    probs = softmax(logits.astype(np.float64))
    loss = float(-np.log(np.maximum(probs[np.arange(n), labels], 1e-300)).mean())
    if cfg.l2:
        loss += cfg.l2 * 0.5 * float((p.dense_w ** 2).sum() + (p.dense_b ** 2).sum())
    d_logits = probs
    d_logits[np.arange(n), labels] -= 1.0
    d_logits = (d_logits / n).astype(np.float32)
    # Too small to move a weight, but products of such numbers are subnormal, which processors handle slowly.
    d_logits[np.abs(d_logits) < NEGLIGIBLE] = 0.0
    g_dense_w = h.T @ d_logits + cfg.l2 * p.dense_w
    g_dense_b = d_logits.sum(axis=0) + cfg.l2 * p.dense_b
    d_h = d_logits @ p.dense_w.T
    if mask is not None:
        d_h = d_h * mask
    g_tokens = np.zeros_like(emb)
    g_conv_w, g_conv_b = [], []
    f = cfg.n_filters
    rows, filters = np.arange(n)[:, None], np.arange(f)
    for i, (w, cw) in enumerate(zip(cfg.widths, p.conv_w)):
        # The pooled value is the ReLU output of one window: it passes the gradient only where it is positive.
        d_pre = d_h[:, i * f:(i + 1) * f] * (pooled[i] > 0)
        parts = []
        for j, part in enumerate(cw.reshape(w, cfg.embed_dim, f)):
            cells = at[rows, firsts[i] + j] * f + filters
            d_product = np.bincount(cells.ravel(), d_pre.ravel(), len(tokens) * f).astype(np.float32).reshape(-1, f)
            parts.append(emb.T @ d_product)
            g_tokens += d_product @ part.T
        g_conv_w.append(np.concatenate(parts))
        g_conv_b.append(d_pre.sum(axis=0))
    g_emb = np.zeros_like(p.embedding)
    g_emb[tokens] = g_tokens
    grads = Params(g_emb, g_conv_w, g_conv_b, g_dense_w, g_dense_b)
    return loss, grads


class Adam:
    def __init__(self, params: Params, lr: float = 0.005, b1: float = 0.9, b2: float = 0.999, eps: float = 1e-8):
        self.lr, self.b1, self.b2, self.eps = lr, b1, b2, eps
        self.m = [np.zeros_like(a) for a in params.arrays()]
        self.v = [np.zeros_like(a) for a in params.arrays()]
        self.t = 0

    def step(self, params: Params, grads: Params, n_widths: int) -> Params:
        self.t += 1
        lr_t = self.lr * np.sqrt(1 - self.b2 ** self.t) / (1 - self.b1 ** self.t)
        new = []
        for a, g, m, v in zip(params.arrays(), grads.arrays(), self.m, self.v):
            m *= self.b1
            m += (1 - self.b1) * g
            v *= self.b2
            square = (1 - self.b2) * g
            square *= g
            v += square
            scale = np.sqrt(v, out=square)
            scale += self.eps
            moved = lr_t * m
            moved /= scale
            new.append(np.subtract(a, moved, out=moved).astype(np.float32))
        return Params.from_arrays(new, n_widths)


def to_bytes(p: Params) -> bytes:
    buf = io.BytesIO()
    np.savez(buf, *p.arrays())
    return buf.getvalue()


def from_bytes(data: bytes, n_widths: int) -> Params:
    with np.load(io.BytesIO(data)) as z:
        arrays = [z[f"arr_{i}"] for i in range(len(z.files))]
    return Params.from_arrays(arrays, n_widths)


def flatten(p: Params) -> np.ndarray:
    return np.concatenate([a.ravel() for a in p.arrays()]).astype(np.float32)


def unflatten(flat: np.ndarray, like: Params, n_widths: int) -> Params:
    out, pos = [], 0
    for a in like.arrays():
        out.append(flat[pos:pos + a.size].reshape(a.shape).astype(np.float32))
        pos += a.size
    return Params.from_arrays(out, n_widths)
