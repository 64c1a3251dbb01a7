"""A small gated recurrent network over word classes, trained and applied in numpy.

Words are ranked by frequency. The first ``learned`` ranks are dealt into classes
of equal size; the network predicts a word's class and then the word within its
class. All rarer words fall into classes in which they keep their share of the
counts, so only the class is predicted. Untrained, the network gives every word
the probability that its count has.

Documents run side by side in lanes. A lane's state is carried from window to
window and starts anew with every document, so whole documents are scored exactly,
and gradients reach back to the beginning of a window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

SLOTS = 64
_STEPS, _LANES, _TRAINED_LANES = 32, 256, 128
#: Words of a text that training reads in one go.
_PIECE = 1024
#: Larger numbers than this are not put into exponentials.
_MOST = np.float32(60)


class Classes(NamedTuple):
    """Where every rank belongs; the last rank stands for all words that have none."""

    of_rank: np.ndarray  # class of each rank
    mass: np.ndarray  # smoothed counts of each class
    counts: np.ndarray  # smoothed count of each rank but the last
    n_learned: int  # classes whose words are predicted


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    np.negative(x, out=x)
    np.exp(np.minimum(x, _MOST, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


def frequency_classes(counts: np.ndarray, unlisted_mass: int, learned: int) -> Classes:
    """Classes of ``SLOTS`` ranks for the first ``learned`` words, then of doubling size, then all words without a rank."""
    smoothed = counts.astype(np.float64) + 1
    learned = min(len(counts), learned)
    n_learned = -(-learned // SLOTS)
    ranks = np.arange(len(counts))
    of_rank = np.where(ranks < learned, ranks // SLOTS, n_learned + np.log2(np.maximum(ranks, 1) / max(learned, 1)).astype(np.int64))
    of_rank = np.append(of_rank, of_rank.max(initial=-1) + 1)
    mass = np.bincount(of_rank, weights=np.append(smoothed, unlisted_mass))
    return Classes(of_rank, mass, smoothed, n_learned)


class Network:
    """Weights in one flat array, which tasks exchange and average."""

    def __init__(self, classes: Classes, hidden: int = 24, state: np.ndarray | None = None) -> None:
        self.classes, self.hidden = classes, hidden
        n_inputs = classes.n_learned * SLOTS + len(classes.mass) - classes.n_learned
        shapes = [(n_inputs, 3 * hidden), (hidden, 3 * hidden), (3 * hidden,), (hidden, len(classes.mass)), (len(classes.mass),),
                  (classes.n_learned, hidden, SLOTS), (classes.n_learned, SLOTS)]
        self._shapes = shapes
        size = sum(int(np.prod(s)) for s in shapes)
        self.state = np.zeros(2 * size, np.float32) if state is None else state.copy()
        self.weights, self._squares = self.state[:size], self.state[size:]
        self.inputs, self.turn, self.bias, self.to_class, self.class_bias, self.to_word, self.word_bias = self._views(self.weights)
        # Rare words share the input of their class.
        ranks = np.arange(len(classes.of_rank))
        self._input_of = np.where(classes.of_rank < classes.n_learned, ranks, classes.of_rank + classes.n_learned * (SLOTS - 1))
        own = np.append(classes.counts, classes.mass[-1]) / classes.mass[classes.of_rank]
        own[-1] = 1  # what a word without a rank has of its class is looked up elsewhere
        self._own_share = np.log(own)
        if state is None:
            rng = np.random.default_rng(0)
            self.inputs[:] = rng.normal(0, 0.3, self.inputs.shape)
            self.turn[:] = rng.normal(0, hidden ** -0.5, self.turn.shape)
            self.class_bias[:] = np.log(classes.mass / classes.mass.sum())
            self.word_bias[:] = -30
            learned = np.flatnonzero(classes.of_rank < classes.n_learned)
            self.word_bias.ravel()[learned] = self._own_share[learned]
            self._squares += 0.1

    def _views(self, flat: np.ndarray) -> list[np.ndarray]:
        ends = np.cumsum([int(np.prod(s)) for s in self._shapes])
        return [flat[end - int(np.prod(s)):end].reshape(s) for end, s in zip(ends, self._shapes)]

    def _run(self, words: np.ndarray, goes_on: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """The state before each word is read, for every step and lane, and what the way back needs."""
        n, seen, states = self.hidden, [], np.empty((*words.shape, self.hidden), np.float32)
        given = self.inputs[words] + self.bias
        for step in range(len(words)):
            before = h * goes_on[step, :, None]
            turned = before @ self.turn
            gates = _sigmoid(given[step, :, :2 * n] + turned[:, :2 * n])
            reset, keep = gates[:, :n], gates[:, n:]
            new = 2 * _sigmoid(2 * (given[step, :, 2 * n:] + reset * turned[:, 2 * n:])) - 1  # the hyperbolic tangent
            h = new + keep * (before - new)
            states[step] = h
            seen.append((before, reset, keep, new, turned[:, 2 * n:]))
        return states, seen

    def _predict(self, states: np.ndarray, targets: np.ndarray, gradient: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log probabilities of the target ranks, and the gradient of their sum for the states if asked for."""
        owner = self.classes.of_rank[targets]
        shares = states @ self.to_class
        shares += self.class_bias
        np.minimum(shares, _MOST, out=shares)
        rows = np.arange(len(targets))
        found = shares[rows, owner]
        np.exp(shares, out=shares)
        total = shares @ np.ones(shares.shape[1], np.float32)
        found -= np.log(total)
        back = None
        if gradient is not None:
            shares /= -total[:, None]
            shares[rows, owner] += 1
            gradient[3][:] = states.T @ shares
            gradient[4][:] = shares.sum(0)
            back = shares @ self.to_class.T
        order = np.argsort(owner, kind="stable")
        bounds = np.searchsorted(owner[order], np.arange(self.classes.n_learned + 1))
        for c in range(self.classes.n_learned):
            at = order[bounds[c]:bounds[c + 1]]
            if not len(at):
                continue
            mine, slot = states[at], targets[at] - c * SLOTS
            rows = np.arange(len(at))
            shares = mine @ self.to_word[c]
            shares += self.word_bias[c]
            np.minimum(shares, _MOST, out=shares)
            own = shares[rows, slot]
            np.exp(shares, out=shares)
            total = shares @ np.ones(SLOTS, np.float32)
            found[at] += own - np.log(total)
            if gradient is not None:
                shares /= -total[:, None]
                shares[rows, slot] += 1
                gradient[5][c] = mine.T @ shares
                gradient[6][c] = shares.sum(0)
                back[at] += shares @ self.to_word[c].T
        rare = order[bounds[-1]:]
        found[rare] += self._own_share[targets[rare]]
        return found, back

    def scores(self, documents: Sequence[np.ndarray]) -> np.ndarray:
        """The log probability of every document, given as ranks that end with that of the text's end."""
        total = np.zeros(len(documents))
        for words, goes_on, targets, owner, h in self._windows(documents, lanes=_LANES):
            states, _ = self._run(words, goes_on, h[0])
            h[0] = states[-1]
            real = owner >= 0
            total += np.bincount(owner[real], self._predict(states[real], targets[real])[0], len(documents))
        return total

    def train(self, documents: Sequence[np.ndarray], rate: float = 0.2) -> None:
        """One pass of truncated backpropagation over the documents.

        Long ones are cut, so that all lanes are in use until the end; the pieces
        begin with a new state.
        """
        pieces = [d[first:first + _PIECE] for d in documents for first in range(0, len(d), _PIECE)]
        flat, step = np.zeros_like(self.weights), np.empty_like(self.weights)
        gradient = self._views(flat)
        for words, goes_on, targets, owner, h in self._windows(pieces, lanes=_TRAINED_LANES):
            states, seen = self._run(words, goes_on, h[0])
            h[0] = states[-1]
            real = owner >= 0
            flat[:] = 0
            to_states = np.zeros_like(states)
            _, to_states[real] = self._predict(states[real], targets[real], gradient)
            self._back(words, goes_on, seen, to_states, gradient)
            flat *= np.count_nonzero(real) ** -0.5
            np.clip(flat, -1, 1, out=flat)
            np.multiply(flat, flat, out=step)
            self._squares += step
            np.sqrt(self._squares, out=step)
            np.divide(flat, step, out=step)
            step *= rate
            self.weights += step

    def _back(self, words: np.ndarray, goes_on: np.ndarray, seen: list[tuple], to_states: np.ndarray, gradient: list[np.ndarray]) -> None:
        n, later = self.hidden, 0.0
        to_given = np.empty((*words.shape, 3 * n), np.float32)
        for step in range(len(words) - 1, -1, -1):
            before, reset, keep, new, turned = seen[step]
            to_h = to_states[step] + later
            to_new = to_h * (1 - keep) * (1 - new * new)
            here = to_given[step]
            here[:, :n] = to_new * turned * reset * (1 - reset)
            here[:, n:2 * n] = to_h * (before - new) * keep * (1 - keep)
            here[:, 2 * n:] = to_new * reset
            gradient[1][:] += before.T @ here
            later = (to_h * keep + here @ self.turn.T) * goes_on[step, :, None]
            here[:, 2 * n:] = to_new
        rows, to_given = words.ravel(), to_given.reshape(-1, 3 * n)
        gradient[2][:] = to_given.sum(0)
        order = np.argsort(rows, kind="stable")
        starts = np.flatnonzero(np.diff(rows[order], prepend=-1))
        gradient[0][rows[order][starts]] = np.add.reduceat(to_given[order], starts)

    def _windows(self, documents: Sequence[np.ndarray], lanes: int) -> Iterator[tuple]:
        """Inputs, whether the state goes on, targets, owners (-1: none) of the words of some steps, and the lanes' state."""
        sizes = np.array([len(d) for d in documents], np.int64)
        if not len(sizes):
            return
        # No more lanes than long texts can fill, so that little is left empty.
        lanes = int(min(lanes, sizes.sum() // sizes.max() + 1))
        queues, filled = [[] for _ in range(lanes)], np.zeros(lanes, np.int64)
        for n in np.argsort(-sizes, kind="stable"):
            lane = int(filled.argmin())
            queues[lane].append(n)
            filled[lane] += sizes[n]
        queues = [queues[lane] for lane in np.argsort(-filled, kind="stable")]
        filled = -np.sort(-filled)
        streams = [np.concatenate([documents[n] for n in q]).astype(np.int64) if q else np.empty(0, np.int64) for q in queues]
        owners = [np.repeat(q, sizes[q]) if q else np.empty(0, np.int64) for q in queues]
        h = [np.zeros((lanes, self.hidden), np.float32)]
        for first in range(0, int(filled[0]), _STEPS):
            open_lanes = int(np.count_nonzero(filled > first))
            h[0] = h[0][:open_lanes]
            shape = min(_STEPS, int(filled[0]) - first), open_lanes
            words, goes_on, targets, owner = np.zeros(shape, np.int64), np.zeros(shape, np.float32), np.zeros(shape, np.int64), np.full(shape, -1)
            for lane in range(open_lanes):
                own, text = owners[lane][first:first + _STEPS], streams[lane]
                targets[:len(own), lane], owner[:len(own), lane] = text[first:first + _STEPS], own
                # The word before; a document begins after the end of another one, which has rank 0.
                ahead = text[max(first - 1, 0):first - 1 + len(own)]
                words[len(own) - len(ahead):len(own), lane] = ahead
                goes_on[:len(own), lane] = own == np.concatenate([owners[lane][first - 1:first] if first else [-1], own[:-1]])
            words[goes_on == 0] = 0
            yield self._input_of[words], goes_on, targets, owner, h
