"""A linear-chain conditional random field with two states, on arrays of equal-length chains."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HASH_BITS = 20


@dataclass
class ChainField:
    """``weights`` score a token's features for state 1 against state 0; place 0 belongs to tokens that
    only fill a chain up, which are always in state 0. ``moves`` scores going from state to state."""

    weights: np.ndarray
    moves: np.ndarray

    @classmethod
    def new(cls) -> "ChainField":
        return cls(np.zeros(1 << HASH_BITS, "float32"), np.zeros((2, 2)))

    def _messages(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Forward and backward messages of chains x tokens, as shares of both states."""
        score = self.weights[features].sum(2, dtype="float64")
        own = np.exp(np.clip(score, -30, 30)) * (features[:, :, 0] > 0)
        step, (n, size) = np.exp(self.moves), own.shape
        ahead, back = np.empty((size, 2, n)), np.empty((size, 2, n))
        a0, a1 = np.ones(n), own[:, 0]
        b0, b1 = np.ones(n), np.ones(n)
        for t in range(size):
            if t:
                a0, a1 = a0 * step[0, 0] + a1 * step[1, 0], (a0 * step[0, 1] + a1 * step[1, 1]) * own[:, t]
            total = a0 + a1
            ahead[t] = a0, a1 = a0 / total, a1 / total
            u = size - 1 - t
            if t:
                e1 = b1 * own[:, u + 1]
                b0, b1 = b0 * step[0, 0] + e1 * step[0, 1], b0 * step[1, 0] + e1 * step[1, 1]
                total = b0 + b1
                b0, b1 = b0 / total, b1 / total
            back[u] = b0, b1
        return ahead, back, own, step

    def marginals(self, features: np.ndarray) -> np.ndarray:
        """The probability of state 1 for every token of (chains, tokens, features)."""
        ahead, back, _, _ = self._messages(features)
        both = ahead * back
        return (both[:, 1] / both.sum(1)).T

    def fit(self, features: np.ndarray, states: np.ndarray, epochs: int = 6, batch: int = 512, rate: float = 0.5,
            decay: float = 1e-4, seed: int = 0) -> None:
        """Maximise the chains' likelihood by adaptive gradient steps."""
        rng, seen, moved = np.random.default_rng(seed), np.full(len(self.weights), 1e-3), np.full((2, 2), 1e-3)
        for _ in range(epochs):
            order = rng.permutation(len(features))
            for at in range(0, len(order), batch):
                pick = order[at:at + batch]
                x, y = features[pick], states[pick]
                ahead, back, own, step = self._messages(x)
                both = ahead * back
                error = y - (both[:, 1] / both.sum(1)).T
                slope = np.bincount(x.ravel(), np.repeat(error.ravel(), x.shape[2]), len(self.weights)) / len(pick)
                slope[0] = 0
                hit = np.flatnonzero(slope)
                slope = slope[hit] - decay * self.weights[hit]
                seen[hit] += slope ** 2
                self.weights[hit] += rate * slope / np.sqrt(seen[hit])
                after = np.stack([back[1:, 0], back[1:, 1] * own.T[1:]], 1)
                pairs = ahead[:-1, :, None] * step[None, :, :, None] * after[:, None]
                pairs /= pairs.sum((1, 2), keepdims=True)
                true = np.bincount((2 * y[:, :-1] + y[:, 1:]).ravel(), minlength=4).reshape(2, 2)
                slope = (true - pairs.sum((0, 3))) / len(pick) - decay * self.moves
                moved += slope ** 2
                self.moves += rate * slope / np.sqrt(moved)
