"""A character tagger in numpy: two LSTMs, one for each direction, under CRF transitions.

Every character of a window gets a score for each tag from the states of both
LSTMs; the CRF adds a score for each pair of neighbouring tags.  Training
maximises the likelihood of the labelled tags, so the model learns where a span
may begin and how it goes on, and the best tags of a window are found together.

Arrays are indexed by place, direction, window and unit, in this order.
"""

from __future__ import annotations

import numpy as np

#: Printable ASCII characters are told apart; other letters and other characters are two classes.
CLASSES = 98
EMBEDDING, UNITS = 12, 16


def characters(text: str) -> np.ndarray:
    """The class of every character.  Class 0 is for places outside a text."""
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    return np.where((code >= 32) & (code < 127), code - 31, np.where(code >= 0xC0, 97, 96))


def _total(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """``scores`` and ``best`` read windows of character classes; ``fit`` trains on tagged ones."""

    def __init__(self, tags: int, seed: int = 0):
        pick = np.random.default_rng(seed)

        def weights(*shape):
            return (pick.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)

        self.of = {
            "embed": weights(CLASSES, EMBEDDING) * 3,
            "inner": weights(2, EMBEDDING, 4 * UNITS),
            "state": weights(2, UNITS, 4 * UNITS),
            "bias": np.zeros((2, 1, 4 * UNITS), np.float32),
            "out": weights(2 * UNITS, tags),
            "prior": np.zeros(tags, np.float32),
            "step": np.zeros((tags, tags), np.float32),
        }
        self.of["bias"][:, :, UNITS : 2 * UNITS] = 1

    def _run(self, windows: np.ndarray):
        """States of both LSTMs, and what going back through them needs."""
        w, length, n = self.of, windows.shape[1], len(windows)
        seen = w["embed"][windows.T]
        seen = np.stack([seen, seen[::-1]], axis=1)
        gates = seen @ w["inner"] + w["bias"]
        cell, state = np.zeros((length + 1, 2, n, UNITS), np.float32), np.zeros((length + 1, 2, n, UNITS), np.float32)
        for t in range(length):
            g = gates[t]
            g += state[t] @ w["state"]
            # The first three gates are sigmoids, written as half a hyperbolic tangent.
            g[..., : 3 * UNITS] *= 0.5
            np.tanh(g, out=g)
            g[..., : 3 * UNITS] *= 0.5
            g[..., : 3 * UNITS] += 0.5
            i, f, o, c = (g[..., k * UNITS : (k + 1) * UNITS] for k in range(4))
            cell[t + 1] = f * cell[t] + i * c
            state[t + 1] = o * np.tanh(cell[t + 1])
        return seen, gates, cell, state

    @staticmethod
    def _joined(state: np.ndarray) -> np.ndarray:
        return np.concatenate([state[1:, 0], state[:0:-1, 1]], axis=-1)

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """The score of each tag at each place: place, window, tag."""
        return self._joined(self._run(windows)[3]) @ self.of["out"] + self.of["prior"]

    def best(self, scores: np.ndarray) -> np.ndarray:
        """The most likely tags of each window: place, window."""
        total, came = scores[0], []
        for here in scores[1:]:
            ways = total[:, :, None] + self.of["step"]
            came.append(ways.argmax(axis=1))
            total = ways.max(axis=1) + here
        tags = [total.argmax(axis=1)]
        for back in reversed(came):
            tags.append(np.take_along_axis(back, tags[-1][:, None], axis=1)[:, 0])
        return np.array(tags[::-1])

    def gradients(self, windows: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean negative log likelihood of ``tags`` (window, place) and its gradients."""
        w, (n, length) = self.of, windows.shape
        seen, gates, cell, state = self._run(windows)
        joined, tags = self._joined(state), tags.T
        scores = joined @ w["out"] + w["prior"]

        # Forward and backward totals of the CRF give the chance of each tag and pair of tags.
        left, right = [scores[0]], [np.zeros_like(scores[0])]
        for here in scores[1:]:
            left.append(_total(left[-1][:, :, None] + w["step"], 1) + here)
        for here in scores[:0:-1]:
            right.append(_total(w["step"] + (right[-1] + here)[:, None, :], 2))
        left, right = np.array(left), np.array(right[::-1])
        total = _total(left[-1], 1)
        chance = np.exp(left + right - total[:, None])
        pairs = np.exp(left[:-1, :, :, None] + w["step"] + (scores[1:] + right[1:])[:, :, None, :] - total[:, None, None])
        place, window = np.indices((length, n))
        truth = scores[place, window, tags].sum(axis=0) + w["step"][tags[:-1], tags[1:]].sum(axis=0)

        d_step = pairs.sum(axis=(0, 1))
        np.subtract.at(d_step, (tags[:-1], tags[1:]), 1)
        d_scores = chance
        d_scores[place, window, tags] -= 1
        d_scores /= n
        d_joined = d_scores @ w["out"].T
        d_state = np.stack([d_joined[..., :UNITS], d_joined[::-1, :, UNITS:]], axis=1)

        # Back through both LSTMs.
        d_gates, d_cell, d_next = np.empty_like(gates), np.zeros_like(cell[0]), np.zeros_like(cell[0])
        for t in range(length - 1, -1, -1):
            i, f, o, c = (gates[t][..., k * UNITS : (k + 1) * UNITS] for k in range(4))
            d_here, bent = d_state[t] + d_next, np.tanh(cell[t + 1])
            d_cell += d_here * o * (1 - bent**2)
            d = d_gates[t]
            d[..., :UNITS] = d_cell * c * i * (1 - i)
            d[..., UNITS : 2 * UNITS] = d_cell * cell[t] * f * (1 - f)
            d[..., 2 * UNITS : 3 * UNITS] = d_here * bent * o * (1 - o)
            d[..., 3 * UNITS :] = d_cell * i * (1 - c**2)
            d_next = d @ w["state"].transpose(0, 2, 1)
            d_cell *= f
        d_seen = d_gates @ w["inner"].transpose(0, 2, 1)
        d_embed = np.zeros_like(w["embed"])
        np.add.at(d_embed, windows.T, d_seen[:, 0] + d_seen[::-1, 1])
        found = {
            "embed": d_embed,
            "inner": np.einsum("tdne,tdng->deg", seen, d_gates, optimize=True),
            "state": np.einsum("tdnu,tdng->dug", state[:-1], d_gates, optimize=True),
            "bias": d_gates.sum(axis=(0, 2))[:, None],
            "out": np.einsum("tnu,tnk->uk", joined, d_scores, optimize=True),
            "prior": d_scores.sum(axis=(0, 1)),
            "step": d_step / n,
        }
        return float((total - truth).mean()), found

    def fit(self, windows: np.ndarray, tags: np.ndarray, passes: int = 6, batch: int = 64, rate: float = 0.02, seed: int = 0) -> "Tagger":
        """Trains by Adam on windows with a tag for each character."""
        pick, steps = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(v) for k, v in self.of.items()}
        square = {k: np.zeros_like(v) for k, v in self.of.items()}
        planned = passes * -(-len(windows) // batch)
        for _ in range(passes):
            order = pick.permutation(len(windows))
            for at in range(0, len(order), batch):
                chosen, steps = order[at : at + batch], steps + 1
                _, found = self.gradients(windows[chosen], tags[chosen])
                now = rate * (1 - 0.9 * steps / planned)
                for k, g in found.items():
                    g = np.clip(g, -1, 1)
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    self.of[k] -= (now * mean[k] / (1 - 0.9**steps) / (np.sqrt(square[k] / (1 - 0.99**steps)) + 1e-8)).astype(np.float32)
        return self
