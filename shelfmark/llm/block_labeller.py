"""A bidirectional LSTM in numpy that labels every element of sequences with a probability.

Sequences are given end to end as a matrix of features and their lengths. Those of similar length run side by side, one
time step after the other, in both directions; each label thus depends on the whole sequence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

SIDE_BY_SIDE = 1 << 14  # elements, padding included, that run through the network at once


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _groups(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Indices of sequences to run together, of similar length."""
    order = np.argsort(lengths, kind="stable")[::-1]
    order = order[lengths[order] > 0]
    while len(order):
        count = max(1, SIDE_BY_SIDE // int(lengths[order[0]]))
        yield order[:count]
        order = order[count:]


class BlockLabeller:
    def __init__(self, features: int, hidden: int = 16, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.hidden, self.weights = hidden, {}
        for way in ("on", "back"):
            self.weights |= {f"in_{way}": draw(features, 4 * hidden), f"self_{way}": draw(hidden, 4 * hidden), f"bias_{way}": np.zeros(4 * hidden, np.float32)}
            self.weights[f"bias_{way}"][hidden : 2 * hidden] = 1  # remember by default
        self.weights |= {"out": draw(2 * hidden), "out_bias": np.zeros(1, np.float32)}

    def _run(self, way: str, inputs: np.ndarray, mask: np.ndarray, state: tuple | None = None) -> tuple[np.ndarray, list]:
        """Hidden states of padded sequences, (time, sequence, feature), and what the gradient needs; ``state`` continues a run."""
        h, c = state or (np.zeros((inputs.shape[1], self.hidden), np.float32),) * 2
        states, steps = np.zeros((*mask.shape[:2], self.hidden), np.float32), []
        for t in self._times(way, len(inputs)):
            z = inputs[t] + h @ self.weights[f"self_{way}"]
            take, keep, show = np.split(_sigmoid(z[:, : 3 * self.hidden]), 3, axis=1)
            new = np.tanh(z[:, 3 * self.hidden :])
            before, c = c, (keep * c + take * new) * mask[t]
            steps.append((t, h, before, c, take, keep, show, new))
            h = states[t] = show * np.tanh(c) * mask[t]
        return states, steps

    @staticmethod
    def _times(way: str, n: int) -> range:
        return range(n) if way == "on" else range(n - 1, -1, -1)

    @staticmethod
    def _places(lengths: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each element of the group's sequences: its row, its time and its sequence's place in the group."""
        sizes, starts = lengths[group], (np.cumsum(lengths) - lengths)[group]
        time = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return np.repeat(starts, sizes) + time, time, np.repeat(np.arange(len(group)), sizes)

    def _forward(self, x: np.ndarray, time: np.ndarray, seq: np.ndarray) -> tuple[np.ndarray, dict]:
        mask = np.zeros((time.max() + 1, seq.max() + 1, 1), np.float32)
        mask[time, seq] = 1
        total, steps = np.repeat(self.weights["out_bias"], len(x)), {}
        for i, way in enumerate(("on", "back")):
            inputs = np.zeros((*mask.shape[:2], 4 * self.hidden), np.float32)
            inputs[time, seq] = x @ self.weights[f"in_{way}"] + self.weights[f"bias_{way}"]
            states, steps[way] = self._run(way, inputs, mask)
            steps[way] = states[time, seq], steps[way], mask
            total = total + steps[way][0] @ self.weights["out"][i * self.hidden : (i + 1) * self.hidden]
        return _sigmoid(total), steps

    def label(self, features: Callable[[np.ndarray], np.ndarray], lengths: np.ndarray) -> np.ndarray:
        """The probability of each element; ``features`` gives the matrix of the rows asked for."""
        found = np.zeros(int(lengths.sum()), np.float32)
        for group in _groups(lengths):
            rows, time, seq = self._places(lengths, group)
            found[rows] = self._forward(features(rows), time, seq)[0] if len(rows) <= SIDE_BY_SIDE else self._label_long(features, rows)
        return found

    def _label_long(self, features: Callable[[np.ndarray], np.ndarray], rows: np.ndarray) -> np.ndarray:
        """Labels of one sequence too long for memory: each direction reads it in pieces."""
        total = np.repeat(self.weights["out_bias"], len(rows))
        pieces = [slice(i, i + SIDE_BY_SIDE) for i in range(0, len(rows), SIDE_BY_SIDE)]
        for i, way in enumerate(("on", "back")):
            state = None
            for piece in pieces if way == "on" else reversed(pieces):
                inputs = features(rows[piece]) @ self.weights[f"in_{way}"] + self.weights[f"bias_{way}"]
                states, steps = self._run(way, inputs[:, None], np.ones((len(inputs), 1, 1), np.float32), state)
                last = states[-1 if way == "on" else 0]
                state = last, steps[-1][3]
                total[piece] += states[:, 0] @ self.weights["out"][i * self.hidden : (i + 1) * self.hidden]
        return _sigmoid(total)

    def _gradient(self, x: np.ndarray, truth: np.ndarray, time: np.ndarray, seq: np.ndarray) -> dict[str, np.ndarray]:
        found, steps = self._forward(x, time, seq)
        error = (found - truth) / len(x)
        slope = {"out_bias": error.sum(keepdims=True), "out": np.zeros_like(self.weights["out"])}
        for i, way in enumerate(("on", "back")):
            states, taken, mask = steps[way]
            part = slice(i * self.hidden, (i + 1) * self.hidden)
            slope["out"][part] = error @ states
            given = np.zeros((*mask.shape[:2], self.hidden), np.float32)
            given[time, seq] = error[:, None] * self.weights["out"][part]
            dz = np.zeros((*mask.shape[:2], 4 * self.hidden), np.float32)
            own, dh, dc = np.zeros_like(self.weights[f"self_{way}"]), 0, 0
            for t, h, before, c, take, keep, show, new in reversed(taken):
                dh = (dh + given[t]) * mask[t]
                bent = np.tanh(c)
                dc = (dc + dh * show * (1 - bent**2)) * mask[t]
                dz[t] = np.concatenate(
                    [dc * new * take * (1 - take), dc * before * keep * (1 - keep), dh * bent * show * (1 - show), dc * take * (1 - new**2)], axis=1
                )
                own += h.T @ dz[t]
                dh, dc = dz[t] @ self.weights[f"self_{way}"].T, dc * keep
            flat = dz[time, seq]
            slope |= {f"self_{way}": own, f"in_{way}": x.T @ flat, f"bias_{way}": flat.sum(axis=0)}
        return slope

    def fit(self, features: Callable[[np.ndarray], np.ndarray], truth: np.ndarray, lengths: np.ndarray, rounds: int = 6, at_once: int = 32, rate: float = 0.01) -> None:
        """Learn labels (0 or 1) of the elements by gradient descent with momentum and scaled steps."""
        rng = np.random.default_rng(11)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        step = 0
        for _ in range(rounds):
            order = rng.permutation(np.flatnonzero(lengths))
            for first in range(0, len(order), at_once):
                rows, time, seq = self._places(lengths, order[first : first + at_once])
                step += 1
                for name, slope in self._gradient(features(rows), truth[rows], time, seq).items():
                    mean[name] += 0.1 * (slope - mean[name])
                    square[name] += 0.01 * (slope**2 - square[name])
                    scale = np.sqrt(square[name] / (1 - 0.99**step)) + 1e-7
                    self.weights[name] = (self.weights[name] - rate * mean[name] / (1 - 0.9**step) / scale).astype(np.float32)
