"""A character-level bidirectional LSTM with CRF transitions, in numpy.

All work is on windows of equal length, as matrices of character classes. The
model is small enough to be trained in seconds on some thousand windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Characters with a class of their own; digits, letters and other characters share one each.
OWN_CLASS = " \n\t@.,;:+-_()[]{}/\\|='\"#%&*$!?<>"
CLASSES = len(OWN_CLASS) + 5
HIDDEN = 16


def _class_table() -> np.ndarray:
    table = np.full(0x250, len(OWN_CLASS) + 4, np.int8)
    for i in range(len(table)):
        c = chr(i)
        if c in OWN_CLASS:
            table[i] = 1 + OWN_CLASS.index(c)
        elif c.isdigit() and c.isascii():
            table[i] = len(OWN_CLASS) + 1
        elif c.isalpha():
            table[i] = len(OWN_CLASS) + 2 + c.isupper()
    return table


_TABLE = _class_table()


def classes(text: str) -> np.ndarray:
    """The class of every character; 0 is left for places outside a text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where(codes < len(_TABLE), _TABLE[np.minimum(codes, len(_TABLE) - 1)], len(OWN_CLASS) + 2).astype(np.int8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class Tagger:
    """Weights by name: ``x`` (direction, class, gates), ``u`` (direction, hidden, gates), ``v`` and ``b`` (emissions), ``t`` (transitions)."""

    p: dict[str, np.ndarray]

    @staticmethod
    def fresh(tags: int, seed: int = 0) -> Tagger:
        rng = np.random.default_rng(seed)
        shapes = {"x": (2, CLASSES, 4 * HIDDEN), "u": (2, HIDDEN, 4 * HIDDEN), "v": (2 * HIDDEN, tags), "b": (tags,), "t": (tags, tags)}
        return Tagger({k: rng.normal(0, 0.3 if k in "xuv" else 0.01, s).astype(np.float32) for k, s in shapes.items()})

    def _direction(self, windows: np.ndarray, d: int, keep: list | None) -> np.ndarray:
        """Hidden states of one direction, in the order in which it reads."""
        n, length = windows.shape
        h = c = np.zeros((n, HIDDEN), np.float32)
        out = np.empty((length, n, HIDDEN), np.float32)
        for t in range(length):
            gates = self.p["x"][d][windows[:, t]] + h @ self.p["u"][d]
            i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN :])
            before, c = c, f * c + i * g
            tanh = np.tanh(c)
            if keep is not None:
                keep.append((i, f, o, g, before, tanh, h))
            out[t] = h = o * tanh
        return out

    def emissions(self, windows: np.ndarray, keep: tuple[list, list] | None = None) -> np.ndarray:
        """Scores by place, window and tag."""
        ahead = self._direction(windows, 0, keep and keep[0])
        back = self._direction(windows[:, ::-1], 1, keep and keep[1])[::-1]
        self.states = np.concatenate([ahead, back], axis=2) if keep else None
        return ahead @ self.p["v"][:HIDDEN] + back @ self.p["v"][HIDDEN:] + self.p["b"]

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The best tag of every character of every window, by the Viterbi algorithm."""
        scores = self.emissions(windows)
        length, n, _ = scores.shape
        best, moves = scores[0], np.empty(scores.shape, np.int8)
        for t in range(1, length):
            paths = best[:, :, None] + self.p["t"]
            moves[t] = paths.argmax(axis=1)
            best = paths.max(axis=1) + scores[t]
        tags = np.empty((n, length), np.int8)
        tags[:, -1] = best.argmax(axis=1)
        for t in range(length - 1, 0, -1):
            tags[:, t - 1] = moves[t, np.arange(n), tags[:, t]]
        return tags

    def _field_slopes(self, scores: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Slopes of the mean log loss by emission and by transition, and that loss."""
        length, n, k = scores.shape
        top = scores.max(axis=2, keepdims=True)
        own, moves = np.exp(scores - top), np.exp(self.p["t"])
        ahead, back, norm = np.empty_like(own), np.ones((n, k), np.float32), np.empty((length, n))
        state = own[0]
        for t in range(length):
            state = own[t] if t == 0 else (ahead[t - 1] @ moves) * own[t]
            norm[t] = state.sum(axis=1)
            ahead[t] = state / norm[t][:, None]
        loss = np.log(norm).sum() + top.sum()
        slopes, by_move = np.empty_like(own), np.zeros((k, k))
        places = np.arange(n)
        for t in range(length - 1, -1, -1):
            both = ahead[t] * back
            slopes[t] = both / both.sum(axis=1, keepdims=True)
            if t:
                right = own[t] * back / norm[t][:, None]
                by_move += (ahead[t - 1].T @ right) * moves
                back = right @ moves.T
        for t in range(length):
            slopes[t, places, tags[:, t]] -= 1
            loss -= scores[t, places, tags[:, t]].sum()
            if t:
                np.subtract.at(by_move, (tags[:, t - 1], tags[:, t]), 1)
                loss -= self.p["t"][tags[:, t - 1], tags[:, t]].sum()
        return slopes / n, by_move / n, float(loss / n)

    def slopes(self, windows: np.ndarray, tags: np.ndarray) -> tuple[dict[str, np.ndarray], float]:
        """Slopes of the mean log loss of tagged windows by every weight, and that loss."""
        keep: tuple[list, list] = ([], [])
        keep[0].append(None), keep[1].append(None)
        scores = self.emissions(windows, keep)
        by_score, by_move, loss = self._field_slopes(scores, tags)
        out = {k: np.zeros_like(v) for k, v in self.p.items()}
        out["t"][:] = by_move
        out["b"][:] = by_score.sum(axis=(0, 1))
        out["v"][:] = np.einsum("tnh,tnk->hk", self.states, by_score)
        by_state = by_score @ self.p["v"].T
        for d in (0, 1):
            read = windows[:, ::-1] if d else windows
            outer = by_state[::-1, :, HIDDEN:] if d else by_state[:, :, :HIDDEN]
            by_h = by_c = np.zeros((len(windows), HIDDEN), np.float32)
            for t in range(windows.shape[1] - 1, -1, -1):
                i, f, o, g, before, tanh, h = keep[d][t + 1]
                by_h = by_h + outer[t]
                by_c = by_c + by_h * o * (1 - tanh**2)
                gates = np.concatenate([by_c * g * i * (1 - i), by_c * before * f * (1 - f), by_h * tanh * o * (1 - o), by_c * i * (1 - g**2)], axis=1)
                np.add.at(out["x"][d], read[:, t], gates)
                out["u"][d] += h.T @ gates
                by_h, by_c = gates @ self.p["u"][d].T, by_c * f
        return out, loss

    def train(self, windows: np.ndarray, tags: np.ndarray, rounds: int, batch: int = 128, rate: float = 0.02, seed: int = 0) -> list[float]:
        """Adam's method on random batches; returns the losses."""
        rng, losses = np.random.default_rng(seed), []
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for r in range(1, rounds + 1):
            some = rng.integers(0, len(windows), batch)
            slopes, loss = self.slopes(windows[some], tags[some])
            losses.append(loss)
            size = min(1.0, 5 / float(np.sqrt(sum((s**2).sum() for s in slopes.values())) + 1e-9))
            step = rate * min(1, 2 * (1 - r / (rounds + 1)))
            for k, s in slopes.items():
                mean[k] = 0.9 * mean[k] + 0.1 * size * s
                square[k] = 0.99 * square[k] + 0.01 * (size * s) ** 2
                self.p[k] -= (step * (mean[k] / (1 - 0.9**r)) / (np.sqrt(square[k] / (1 - 0.99**r)) + 1e-6)).astype(np.float32)
        return losses
