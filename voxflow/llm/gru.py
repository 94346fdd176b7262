"""A small gated recurrent language model in numpy.

The model reads token by token and predicts the next one in two steps: its class, then the token
within the class. Common tokens have classes of their own, whose softmax depends on the state. Each
remaining class is a band of rarer tokens of about the same count, which share it in proportion to
their counts plus 0.1. So the vocabulary can be of any size while the model stays small, and an
untrained model already equals the token frequencies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ADDED = 0.1
CLASS_SIZE = 64
#: So many predictions are made at once: their numbers stay in the processor's cache.
ROWS = 4096


@dataclass
class Vocabulary:
    """What the model must know of the token counts, of bounded size.

    ``head`` has the hashes of the common tokens, commonest first, and ``head_counts`` their counts;
    ``bands`` has, for each power of two, the summed counts plus 0.1 each of the other tokens, with
    those never seen as one more token.
    """

    head: np.ndarray
    head_counts: np.ndarray
    bands: np.ndarray

    def __post_init__(self):
        self.order = np.argsort(self.head)
        self.head_classes = -(-len(self.head) // CLASS_SIZE)
        self.classes = self.head_classes + len(self.bands)
        self.inputs = len(self.head) + len(self.bands)

    def encode(self, counts: np.ndarray, named: np.ndarray,
               tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Class, input number and fixed log probability within the class (0 for common tokens), by count.

        ``tokens`` has the hashes of those at the places ``named``; all common tokens must be among them.
        """
        band = np.minimum(np.log2(np.maximum(counts, 1)).astype(np.int64), len(self.bands) - 1)
        kind, number = self.head_classes + band, len(self.head) + band
        fixed = np.log((counts + ADDED) / self.bands[band])
        if len(self.head):
            place = np.minimum(np.searchsorted(self.head, tokens, sorter=self.order), len(self.head) - 1)
            rank = self.order[place]
            common = self.head[rank] == tokens
            named, rank = named[common], rank[common]
            kind[named], number[named], fixed[named] = rank // CLASS_SIZE, rank, 0
        return kind.astype(np.int32), number.astype(np.int32), fixed.astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, computed in place."""
    np.exp(np.negative(x, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


class Model:
    """Weights of the network; all of them lie in ``weights`` by name.

    The last row of the output weights is their bias, so states go there with a constant one behind
    them. While documents are read, arrays have a row per feature and a column per document.
    """

    def __init__(self, vocabulary: Vocabulary, width: int = 16, seed: int = 1):
        self.vocabulary, self.width = vocabulary, width
        rng = np.random.default_rng(seed)
        v, n = vocabulary, width
        head = np.zeros(v.head_classes * CLASS_SIZE)
        head[:len(v.head)] = v.head_counts + ADDED
        groups = head.reshape(-1, CLASS_SIZE)
        mass = np.concatenate([groups.sum(axis=1), v.bands])
        self.weights = {
            "inputs": rng.normal(0, 0.3, (v.inputs, 3 * n)),
            "state": rng.normal(0, 0.5 / np.sqrt(n), (n, 3 * n)),
            "classes": np.zeros((n + 1, v.classes)),
            "tokens": np.zeros((v.head_classes, n + 1, CLASS_SIZE)),
        }
        self.weights["classes"][n] = np.log(mass / mass.sum() + 1e-30)
        self.weights["tokens"][:, n] = np.log(groups + 1e-30)
        self.weights = {k: w.astype(np.float32) for k, w in self.weights.items()}
        self.weights["inputs"][:, :n] += 1

    def pack(self) -> bytes:
        return b"".join(w.tobytes() for w in self.weights.values())

    def unpack(self, raw: bytes) -> Model:
        at = 0
        for k, w in self.weights.items():
            self.weights[k] = np.frombuffer(raw, np.float32, w.size, at).reshape(w.shape).copy()
            at += w.nbytes
        return self

    def step(self, state: np.ndarray, gates: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and what the gradient needs: update and reset gates, candidate, its recurrent part.

        ``gates`` has the input weights of each document's token.
        """
        n = self.width
        past = self.weights["state"].T @ state
        both = _sigmoid(gates[:2 * n] + past[:2 * n])
        keep, reset, past = both[:n], both[n:], past[2 * n:]
        new = reset * past
        new += gates[2 * n:]
        np.tanh(new, out=new)
        after = state - new
        after *= keep
        after += new
        return after, keep, reset, new, past

    def predict(self, states: np.ndarray, kind: np.ndarray, number: np.ndarray,
                slopes: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log probability of each token given the state before it (a row each), without its fixed part.

        With ``slopes``, the gradients of the mean loss go there, and that of the states is returned.
        """
        w, n, total = self.weights, self.width, max(len(kind), 1)
        # Rows are put in order of their classes, so those of one class are a slice.
        order = np.argsort(kind.astype(np.min_scalar_type(self.vocabulary.classes)), kind="stable")
        kind, number = kind[order], number[order]
        h = np.ones((len(order), n + 1), np.float32)
        h[:, :n] = states[order]
        ends = np.searchsorted(kind, np.arange(self.vocabulary.head_classes + 1))
        parts = [(c, slice(ends[c], ends[c + 1])) for c in np.flatnonzero(np.diff(ends)).tolist()]
        found = np.empty(len(order), np.float32)
        back = None if slopes is None else np.empty((len(order), n), np.float32)

        def softmax(out: np.ndarray, right: np.ndarray) -> np.ndarray:
            """Log probabilities of the right columns; ``out`` becomes its own gradient if that is wanted."""
            # Outputs stay near log frequencies, so exp needs no shift; products sum rows faster than sum().
            at = np.arange(0, out.size, out.shape[1]) + right
            score = out.ravel()[at]
            np.exp(out, out=out)
            sums = out @ np.ones(out.shape[1], np.float32)
            if slopes is not None:
                out *= (1 / (sums * total))[:, None]
                out.ravel()[at] -= 1 / total
            return score - np.log(sums)

        for start in range(0, len(order), ROWS):
            some = slice(start, start + ROWS)
            out = h[some] @ w["classes"]
            found[some] = softmax(out, kind[some])
            if slopes is not None:
                slopes["classes"] = slopes.get("classes", 0) + h[some].T @ out
                np.matmul(out, w["classes"][:n].T, out=back[some])
        if slopes is not None:
            slopes["tokens"] = np.zeros_like(w["tokens"])
        if parts:
            out = np.empty((ends[-1], CLASS_SIZE), np.float32)
            for c, rows in parts:
                np.matmul(h[rows], w["tokens"][c], out=out[rows])
            found[:ends[-1]] += softmax(out, number[:ends[-1]] % CLASS_SIZE)
            if slopes is not None:
                for c, rows in parts:
                    np.matmul(h[rows].T, out[rows], out=slopes["tokens"][c])
                    back[rows] += out[rows] @ w["tokens"][c, :n].T
        score = np.empty_like(found)
        score[order] = found
        if slopes is not None:
            unsorted = np.empty_like(back)
            unsorted[order] = back
            back = unsorted
        return score, back


def train(model: Model, kind: np.ndarray, number: np.ndarray, first: np.ndarray, rate: float,
          streams: int = 256, window: int = 16) -> None:
    """One pass over a run of documents by truncated backpropagation.

    ``first`` marks the first token of each document. The run is cut into parallel streams; each
    carries its state from window to window and drops it where a document ends, while gradients stay
    within a window.
    """
    streams = max(1, min(streams, len(kind) // window))
    length = len(kind) // streams
    if not length:
        return
    kind, number, first = (x[:streams * length].reshape(streams, length).T for x in (kind, number, first))
    n, w = model.width, model.weights
    state, square = np.zeros((n, streams), np.float32), {k: np.full_like(v, 1e-8) for k, v in w.items()}
    for start in range(0, length, window):
        kinds, numbers = kind[start:start + window], number[start:start + window]
        alive = (~first[start:start + window]).astype(np.float32)[:, None]
        steps = len(kinds)
        gates = np.ascontiguousarray(w["inputs"][numbers].transpose(0, 2, 1))
        before, keep, reset, new, past = np.empty((5, steps, n, streams), np.float32)
        for t in range(steps):
            np.multiply(state, alive[t], out=before[t])
            state, keep[t], reset[t], new[t], past[t] = model.step(before[t], gates[t])
        slopes: dict = {}
        states = before.transpose(0, 2, 1).reshape(-1, n)
        _, back = model.predict(states, kinds.ravel(), numbers.ravel(), slopes)
        back = np.ascontiguousarray(back.reshape(steps, streams, n).transpose(0, 2, 1))
        # How the gates' inputs change the next state; the candidate's recurrent part is what reset lets through.
        change = np.empty((steps, 3, n, streams), np.float32)
        change[:, 0] = (before - new) * keep * (1 - keep)
        change[:, 2] = d_new = (1 - keep) * (1 - new * new)
        change[:, 1] = d_new * past * reset * (1 - reset)
        change[:, 2] *= reset
        onward, onwards = np.zeros((n, streams), np.float32), np.empty((steps, n, streams), np.float32)
        for t in reversed(range(steps)):
            onwards[t] = onward
            change[t] *= onward
            onward = onward * keep[t]
            onward += w["state"] @ change[t].reshape(3 * n, streams)
            onward += back[t]
            onward *= alive[t]
        into = change.reshape(steps, 3 * n, streams).transpose(0, 2, 1).reshape(-1, 3 * n)
        slopes["state"] = states.T @ into
        into[:, 2 * n:] = (onwards * d_new).transpose(0, 2, 1).reshape(-1, n)
        used = numbers.ravel()
        order = np.argsort(used.astype(np.min_scalar_type(model.vocabulary.inputs)), kind="stable")
        rows, at = np.unique(used[order], return_index=True)
        found = np.add.reduceat(into[order], at)
        for k, slope in slopes.items():
            square[k] += 0.02 * (slope * slope - square[k])
            w[k] -= rate * slope / (np.sqrt(square[k]) + 1e-5)
        square["inputs"][rows] += 0.02 * (found * found - square["inputs"][rows])
        w["inputs"][rows] -= rate * found / (np.sqrt(square["inputs"][rows]) + 1e-5)


def score(model: Model, kind: np.ndarray, number: np.ndarray, at: np.ndarray, window: int = 64) -> np.ndarray:
    """Natural log probability of each whole document, without the fixed parts of its tokens.

    ``at`` says where each document's tokens start. Documents are read side by side, longest first, in
    windows; each carries its state from one window to the next until it ends.
    """
    length = np.diff(at)
    total = np.zeros(len(length))
    order = np.argsort(-length, kind="stable")
    inputs = model.weights["inputs"]
    for group in range(0, len(order), 1024):
        docs = order[group:group + 1024]
        left, begin = length[docs], at[:-1][docs]
        state, t = np.zeros((model.width, len(docs)), np.float32), 0
        while len(docs) and t < left[0]:
            states, places, owner = [], [], []
            for t in range(t, min(t + window, int(left[0]))):
                live = int(np.searchsorted(-left, -t, "left"))
                state = state[:, :live]
                states.append(state.T)
                places.append(begin[:live] + t)
                owner.append(docs[:live])
                state = model.step(state, np.ascontiguousarray(inputs[number[places[-1]]].T))[0]
            t += 1
            place = np.concatenate(places)
            found, _ = model.predict(np.concatenate(states), kind[place], number[place])
            total += np.bincount(np.concatenate(owner), found, len(total))
    return total
