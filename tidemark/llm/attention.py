"""A small causal self-attention language model in NumPy.

One attention layer over symbols. Texts are cut into windows of ``span`` symbols; each
window also sees the ``span`` symbols before it as context, so windows overlap, and every
symbol is scored once. A prediction is made in two steps, first the symbol's class, then
the symbol within the class, so that it costs two short softmaxes instead of a long one.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise

import numpy as np

CLASSES = MEMBERS = 32
_LIMIT = 3.0  # of queries and keys, which keeps the exponentials of their products in range


class Attention:
    """Parameters are views into one flat array, ``flat``, so models can be averaged and sent as one."""

    def __init__(self, symbol_counts: np.ndarray, width: int = 24, span: int = 16, flat: np.ndarray | None = None):
        """``symbol_counts`` has one entry for each class and member; 0 marks an unused place."""
        n = CLASSES * MEMBERS
        self.width, self.span, self.pad, self.begin = width, span, n, n + 1
        shapes = {"q": (n + 2, width + 1), "k": (n + 2, width + 1), "v": (n + 2, width), "r": (n + 2, width),
                  "distance": (2 * span,), "u1": (width, CLASSES), "b1": (CLASSES,), "u2": (CLASSES, width, MEMBERS),
                  "b2": (CLASSES, MEMBERS)}
        size = sum(int(np.prod(s)) for s in shapes.values())
        new = flat is None
        self.flat = np.random.default_rng(1).normal(0, 0.1, size).astype(np.float32) if new else flat.astype(np.float32)
        self.p, self.rooms, at = {}, {}, 0
        for name, shape in shapes.items():
            end = at + int(np.prod(shape))
            self.p[name], at = self.flat[at:end].reshape(shape), end
        if new:
            counts = symbol_counts.reshape(CLASSES, MEMBERS).astype(np.float64)
            self.p["b1"][:] = np.log(np.maximum(counts.sum(axis=1), 1e-9))
            self.p["b2"][:] = np.log(np.maximum(counts, 1e-9))
            self.p["b1"] -= self.p["b1"].max()
            self.p["b2"] -= self.p["b2"].max(axis=1, keepdims=True)
            self.p["distance"][:] = 0
            self.p["k"][:, -1] = 0
        self.fix()
        i, j = np.arange(span)[:, None], np.arange(2 * span)
        self.behind = np.clip(span + i - j, 0, 2 * span - 1)
        self.future = np.where(j > span + i, np.float32(-1e4), np.float32(0))

    def fix(self) -> None:
        """Keep the constants among the parameters, and the others in range."""
        for name in ("q", "k", "distance"):
            np.clip(self.p[name], -_LIMIT, _LIMIT, out=self.p[name])
        self.p["q"][:, -1] = 1
        self.p["k"][self.pad] = 0
        self.p["k"][self.pad, -1] = -1e4  # padding is never attended to

    def windows(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inputs (with context), targets, and where each symbol's target lies, for texts laid end to end."""
        per_text = -(-lengths // self.span)
        place = np.arange(len(symbols)) + np.repeat((np.cumsum(per_text) - per_text) * self.span - (np.cumsum(lengths) - lengths), lengths)
        target = np.full(per_text.sum() * self.span, self.pad, np.int32)
        target[place] = symbols
        own = np.append(np.int32(self.begin), target[:-1]).reshape(-1, self.span)
        first = (np.cumsum(per_text) - per_text)[per_text > 0]
        own[first, 0] = self.begin
        context = np.empty_like(own)
        context[1:] = own[:-1]
        context[first] = self.pad
        return np.concatenate([context, own], axis=1), target.reshape(-1, self.span), place

    def _hidden(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        """The last layer's inputs, and what a gradient needs. All of it is overwritten by the next batch."""
        n, both = len(x), x.shape[1]
        q, r = (self._take(name, x[:, self.span:]) for name in ("q", "r"))
        k, v = (self._take(name, x) for name in ("k", "v"))
        turned = self._room("turned k", (n, self.width + 1, both))
        np.copyto(turned, k.transpose(0, 2, 1))
        a = np.matmul(q, turned, out=self._room("a", (n, self.span, both)))
        a += self.p["distance"][self.behind] + self.future
        np.exp(a, out=a)
        total = (a.reshape(-1, both) @ np.ones(both, np.float32)).reshape(n, self.span, 1)
        mixed = np.matmul(a, v, out=self._room("mixed", (n, self.span, self.width)))
        mixed /= total
        r += mixed
        return np.tanh(r, out=r).reshape(-1, self.width), a, total, mixed, q, k, v

    def _room(self, name: str, shape: tuple[int, ...]) -> np.ndarray:
        """An array that is used again for every batch; fresh memory would cost more than the arithmetic."""
        room = self.rooms.get(name)
        if room is None or room.shape[1:] != shape[1:] or len(room) < shape[0]:
            room = self.rooms[name] = np.empty(shape, np.float32)
        return room[:shape[0]]

    def _take(self, name: str, at: np.ndarray) -> np.ndarray:
        table = self.p[name]
        return np.take(table, at, axis=0, mode="clip", out=self._room(name, (*at.shape, table.shape[1])))

    def _odds(self, hidden: np.ndarray, target: np.ndarray) -> tuple:
        """The odds of every class, and of every member of the target's class, with the places of the targets' own.

        Rows are in the order of their targets' classes, so that a class is a slice; padding is left out.
        """
        kind = (target // MEMBERS).astype(np.uint8)  # short numbers are sorted by their digits
        order = np.argsort(kind, kind="stable")
        bounds = np.searchsorted(kind[order], np.arange(CLASSES + 1)).tolist()
        order = order[:bounds[-1]]
        h, n = np.take(hidden, order, axis=0), len(order)
        d1 = np.matmul(h, self.p["u1"], out=self._room("d1", (n, CLASSES)))
        d1 += self.p["b1"]
        d2 = self._room("d2", (n, MEMBERS))
        slices = [(c, slice(i, j)) for c, (i, j) in enumerate(pairwise(bounds)) if i < j]
        for c, own in slices:
            np.matmul(h[own], self.p["u2"][c], out=d2[own])
            d2[own] += self.p["b2"][c]
        for d in (d1, d2):
            np.exp(np.minimum(d, 60, out=d), out=d)
        first = np.arange(0, n * MEMBERS, MEMBERS)
        return order, slices, h, ((d1, first + kind[order]), (d2, first + target[order] % MEMBERS))

    def score(self, x: np.ndarray, target: np.ndarray, start_classes: int) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probability of every target, and of any symbol in the first ``start_classes`` classes; 0 for padding."""
        order, _, _, ((d1, kind), (d2, member)) = self._odds(self._hidden(x)[0], target.ravel())
        total = d1 @ np.ones(CLASSES, np.float32)
        chosen, starts = np.zeros((2, target.size), np.float32)
        own = np.take(d1, kind) / total * (np.take(d2, member) / (d2 @ np.ones(MEMBERS, np.float32)))
        chosen[order] = np.log(np.maximum(own, 1e-30))
        starts[order] = np.log(np.maximum(d1 @ (np.arange(CLASSES) < start_classes).astype(np.float32) / total, 1e-30))
        return chosen, starts

    def gradient(self, x: np.ndarray, target: np.ndarray) -> tuple[float, Attention]:
        """Mean loss of a batch of windows, and its gradient in the same layout as the parameters."""
        g = Attention.__new__(Attention)
        g.flat, g.p, at = np.zeros_like(self.flat), {}, 0
        for name, value in self.p.items():
            g.p[name], at = g.flat[at:at + value.size].reshape(value.shape), at + value.size
        hidden, a, total, mixed, q, k, v = self._hidden(x)

        order, slices, h, odds = self._odds(hidden, target.ravel())
        (d1, _), (d2, _) = odds
        n, loss = max(len(order), 1), 0.0
        for d, right in odds:
            sums = d @ np.ones(d.shape[1], np.float32)
            loss -= float(np.log(np.maximum(np.take(d, right) / sums, 1e-30)).sum())
            d *= (1 / (sums * np.float32(n)))[:, None]
            d.reshape(-1)[right] -= np.float32(1 / n)
        np.matmul(h.T, d1, out=g.p["u1"])
        g.p["b1"][:] = np.ones(len(h), np.float32) @ d1
        dh = d1 @ self.p["u1"].T
        for c, own in slices:
            np.matmul(h[own].T, d2[own], out=g.p["u2"][c])
            g.p["b2"][c] = np.ones(own.stop - own.start, np.float32) @ d2[own]
            dh[own] += d2[own] @ self.p["u2"][c].T

        dz = self._room("dz", hidden.shape)
        dz[:] = 0
        dh *= 1 - h * h
        dz[order] = dh
        dz = dz.reshape(mixed.shape)
        da = dz / total
        turned = self._room("turned v", (len(x), self.width, x.shape[1]))
        np.copyto(turned, v.transpose(0, 2, 1))
        ds = np.matmul(da, turned, out=self._room("ds", a.shape))
        mixed *= da
        ds -= (mixed.reshape(-1, self.width) @ np.ones(self.width, np.float32)).reshape(total.shape)
        ds *= a
        by_place = np.ones(len(x), np.float32) @ ds.reshape(len(x), -1)
        g.p["distance"][:] = np.bincount(self.behind.ravel(), by_place, 2 * self.span)
        for names, at, parts in ((("q", "r"), x[:, self.span:], (ds @ k, dz)),
                                 (("k", "v"), x, (ds.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ da))):
            symbols = at.astype(np.uint16).ravel()  # short numbers are sorted by their digits
            order = np.argsort(symbols, kind="stable")
            symbols = symbols[order]
            first = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
            for name, part in zip(names, parts, strict=True):
                g.p[name][symbols[first]] = np.add.reduceat(np.take(part.reshape(len(order), -1), order, axis=0), first)
        return loss / n, g

    def train(self, batches: Iterable[tuple[np.ndarray, np.ndarray]], rate: float) -> int:
        """One step of Adam, at a falling rate, for each batch of inputs and targets; returns the number of windows seen."""
        mean, square, seen = np.zeros_like(self.flat), np.zeros_like(self.flat), 0  # ten and a hundred times the averages
        parts = [slice(i, i + (1 << 14)) for i in range(0, len(self.flat), 1 << 14)]  # that stay in the cache
        for t, (x, target) in enumerate(batches, 1):
            flat = self.gradient(x, target)[1].flat
            unbias = (1 - 0.99 ** t) ** 0.5
            step = rate / (1 + t / 100) * unbias / (1 - 0.9 ** t)
            for part in parts:
                g, m, s = flat[part], mean[part], square[part]
                m *= 0.9
                m += g
                s *= 0.99
                g *= g
                s += g
                np.sqrt(s, out=g)
                g += 1e-7 * unbias
                np.divide(m, g, out=g)
                g *= step
                self.flat[part] -= g
            self.fix()
            seen += len(x)
        return seen
