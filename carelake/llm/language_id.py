"""Language identification with a small bidirectional gated recurrent network over bytes.

The network reads a text in windows of 64 bytes, forwards and backwards, labels every byte position with
a probability per language, and the document's probabilities are the mean over all its positions. It is
written in numpy and trained by backpropagation through time on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from carelake.llm.class_model import held_out

WINDOW = 64
HIDDEN = 8
#: Documents and characters per language that training reads at most (in expectation for the first).
SAMPLE, SAMPLE_CHARS = 400, 1500
STEPS, BATCH = 400, 128


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.multiply(x, np.float32(0.5), out=x)
    np.tanh(x, out=x)
    x += np.float32(1)
    x *= np.float32(0.5)
    return x


@dataclass
class Direction:
    """A gated recurrent layer: input weights by byte value, and recurrent weights. Gates: update, reset, new."""

    inputs: np.ndarray
    recurrent: np.ndarray

    def forward(self, steps: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after every step, for bytes of shape (time, batch). ``keep`` collects what training needs."""
        size = self.recurrent.shape[0]
        state = np.zeros((steps.shape[1], size), np.float32)
        states = np.empty((*steps.shape, size), np.float32)
        for t, column in enumerate(steps):
            given = self.inputs[column]
            turned = state @ self.recurrent
            gates = _sigmoid(given[:, : 2 * size] + turned[:, : 2 * size])
            update, reset = gates[:, :size], gates[:, size:]
            new = np.tanh(given[:, 2 * size :] + reset * turned[:, 2 * size :])
            if keep is not None:
                keep.append((state, turned[:, 2 * size :], update, reset, new))
            state = new + update * (state - new)
            states[t] = state
        return states

    def backward(self, steps: np.ndarray, kept: list, above: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the weights, given those of the states."""
        size = self.recurrent.shape[0]
        d_recurrent = np.zeros_like(self.recurrent)
        d_given = np.empty((*steps.shape, 3 * size), np.float32)
        carried = np.zeros_like(above[0])
        for t in range(len(steps) - 1, -1, -1):
            state, turned, update, reset, new = kept[t]
            carried = carried + above[t]
            d_new = carried * (1 - update) * (1 - new * new)
            d_update = carried * (state - new) * update * (1 - update)
            d_reset = d_new * turned * reset * (1 - reset)
            d_turned = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
            d_given[t] = np.concatenate([d_update, d_reset, d_new], axis=1)
            d_recurrent += state.T @ d_turned
            carried = carried * update + d_turned @ self.recurrent.T
        flat = steps.ravel()
        order = np.argsort(flat, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(flat[order])))
        d_inputs = np.zeros_like(self.inputs)
        d_inputs[flat[order][first]] = np.add.reduceat(d_given.reshape(-1, 3 * size)[order], first, axis=0)
        return d_inputs, d_recurrent


@dataclass
class Network:
    """Both directions and the output layer that labels each position."""

    languages: list[str]
    ahead: Direction
    back: Direction
    output: np.ndarray
    bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [self.ahead.inputs, self.ahead.recurrent, self.back.inputs, self.back.recurrent, self.output, self.bias]

    def positions(self, steps: np.ndarray, ahead: list | None = None, back: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities at every position, and the joined states, for bytes of shape (time, batch)."""
        states = np.concatenate([self.ahead.forward(steps, ahead), self.back.forward(steps[::-1], back)[::-1]], axis=2)
        scores = states @ self.output + self.bias
        scores -= scores.max(axis=2, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=2, keepdims=True)
        return scores, states

    def document(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities over all positions of each non-empty text."""
        counts = [-(-len(t) // WINDOW) for t in texts]
        padded = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts))
        windows = np.frombuffer(padded, np.uint8).reshape(-1, WINDOW)
        sums = np.empty((len(windows), len(self.languages)), np.float32)
        for start in range(0, len(windows), 2048):
            steps = np.ascontiguousarray(windows[start : start + 2048].T)
            found, _ = self.positions(steps)
            found *= (steps != 0)[:, :, None]
            sums[start : start + 2048] = found.sum(axis=0)
        firsts = np.cumsum([0, *counts[:-1]])
        pooled = np.add.reduceat(sums.astype(np.float64), firsts, axis=0)
        return pooled / np.maximum(pooled.sum(axis=1, keepdims=True), 1e-30)


def train_network(texts: list[bytes], labels: list[str], hidden: int = HIDDEN, steps: int = STEPS, seed: int = 5) -> Network:
    """Fit the network by backpropagation through time with Adam, on random windows drawn evenly per language."""
    random = np.random.default_rng(seed)
    languages = sorted(set(labels))
    weights = lambda *shape, scale: (random.standard_normal(shape) * scale).astype(np.float32)
    layers = [Direction(weights(256, 3 * hidden, scale=0.1), weights(hidden, 3 * hidden, scale=hidden**-0.5)) for _ in range(2)]
    net = Network(languages, *layers, weights(2 * hidden, len(languages), scale=0.1), np.zeros(len(languages), np.float32))
    pools = [np.frombuffer(b"\n".join(t for t, l in zip(texts, labels) if l == name).ljust(WINDOW + 1, b"\n"), np.uint8) for name in languages]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights()]
    for step in range(1, steps + 1):
        wanted = np.arange(BATCH) % len(languages)
        places = [int(random.integers(0, len(pools[k]) - WINDOW)) for k in wanted]
        batch = np.stack([pools[k][p : p + WINDOW] for k, p in zip(wanted, places)], axis=1)
        ahead, back = [], []
        found, states = net.positions(batch, ahead, back)
        found[:, np.arange(BATCH), wanted] -= 1
        found /= found.shape[0] * BATCH
        above = found @ net.output.T
        grads = [
            *net.ahead.backward(batch, ahead, above[:, :, :hidden]),
            *net.back.backward(batch[::-1], back, above[::-1, :, hidden:]),
            np.einsum("tbi,tbj->ij", states, found),
            found.sum(axis=(0, 1)),
        ]
        rate = 0.03 * (1 - step / (steps + 1))
        for weight, grad, (mean, square) in zip(net.weights(), grads, moments):
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad * grad - square)
            weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return net


def labelled_sample(docs: DataFrame, doc_id: str, text: str, lang: str, size: int = SAMPLE, chars: int = SAMPLE_CHARS) -> tuple[list[bytes], list[str]]:
    """About ``size`` texts per language, picked by a hash of the id; of each at most ``chars`` characters from a hashed place."""
    known = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0))
    rows = known.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    counts = known.groupBy(F.col(lang).alias("l")).count()
    draw = F.pmod(F.xxhash64("id", F.lit(3)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    place = F.pmod(F.xxhash64("id", F.lit(4)), F.greatest(F.length("text") - F.lit(chars), F.lit(1))).cast("int") + 1
    picked = rows.join(F.broadcast(counts.where("count > 0")), F.col("lang") == F.col("l")).where(draw * F.col("count") < size)
    found = picked.select("id", "lang", F.substr("text", place, F.lit(chars)).alias("text")).orderBy("lang", "id", "text").collect()
    return [row.text.encode() for row in found], [row.lang for row in found]


def identify(docs: DataFrame, net: Network | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id, lang_pred, score``.

    ``score`` is the pooled probability of the predicted language. A text that is null or has no letter is
    ``und`` with score 0; so is every text without a trained network. Only the text is read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = ["und"] * len(batch), [0.0] * len(batch)
            texts = batch["text"].to_pylist()
            rows = [i for i, good in enumerate(batch["letters"].to_pylist()) if good and shared.value is not None]
            start = 0
            while start < len(rows):
                stop, held = start, 0
                while stop < len(rows) and (held < 1 << 21 or stop == start):
                    held += len(texts[rows[stop]])
                    stop += 1
                for row, found in zip(rows[start:stop], shared.value.document([texts[i] for i in rows[start:stop]])):
                    best = int(found.argmax())
                    names[row], scores[row] = shared.value.languages[best], min(1.0, float(found[best]))
                start = stop
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("letters")
    rows = docs.select(F.col(doc_id).alias("doc_id"), letters, F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, lang_pred string, score double")


def identify_held_out(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", parts: int = 4, part: int = 2) -> DataFrame:
    """Train on labelled documents outside the held-out part, and label every document."""
    out = held_out(F.col(doc_id), parts, part)
    texts, labels = labelled_sample(docs.where(~out), doc_id, text, lang)
    found = identify(docs, train_network(texts, labels) if texts else None, doc_id, text)
    return found.select("doc_id", held_out(F.col("doc_id"), parts, part).alias("held_out"), "lang_pred", "score")
