"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over windows of fixed length, each window
keeps the strongest response of every filter, and a softmax layer turns those
into language probabilities.  The network is trained here, in numpy, on a
bounded sample of labelled texts; scoring covers every byte of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.sampling import bounded_sample, held_out
from tarmac.llm.words import Texts, blocks, frees_memory

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
# Windows scored together, so that their responses stay in the cache.
TILE = 64
# Labelled texts that the network is trained on, at most.
TRAINING_TEXTS = 3_000
UNDETERMINED = "und"


def text_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(windows of lower-cased bytes padded with spaces, the text of each, its share of real bytes)."""
    counts = np.array([-(-len(t) // WINDOW_BYTES) for t in texts], np.int64)
    padded = b"".join(t.lower().ljust(n * WINDOW_BYTES) for t, n in zip(texts, counts))
    owner = np.repeat(np.arange(len(texts)), counts)
    filled = np.full(len(owner), 1.0)
    ends = np.cumsum(counts)
    for i in np.flatnonzero(counts):
        filled[ends[i] - 1] = (len(texts[i]) - (counts[i] - 1) * WINDOW_BYTES) / WINDOW_BYTES
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES), owner, filled


@dataclass
class ByteNetwork:
    """``filters``: for each width, responses by position in the filter, byte and filter."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Strongest response of every filter in every window, and all responses by filter width."""
        best, responses = [], []
        at = windows.astype(np.intp)
        for table in self.filters:
            reach = WINDOW_BYTES - len(table) + 1
            response = np.take(table[0], at[:, :reach], axis=0, mode="clip")
            for j in range(1, len(table)):
                response += np.take(table[j], at[:, j : j + reach], axis=0, mode="clip")
            responses.append(response)
            # Folding halves onto each other is several times faster than a maximum along the middle axis.
            while response.shape[1] > 1:
                half = (response.shape[1] + 1) // 2
                response = np.maximum(response[:, :half], response[:, -half:])
            best.append(response[:, 0])
        return np.concatenate(best, axis=1), responses

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.weights + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def text_probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Mean over each text's windows, weighted by their real bytes; zero for empty texts."""
        windows, owner, filled = text_windows(texts)
        out = np.zeros((len(texts), len(self.languages)))
        for i in range(0, len(windows), TILE):
            found = self.probabilities(self.pooled(windows[i : i + TILE])[0])
            np.add.at(out, owner[i : i + TILE], found * filled[i : i + TILE, None])
        return out / np.maximum(out.sum(axis=1, keepdims=True), 1e-12)


def train_network(texts: list[bytes], labels: list[str], epochs: int = 6, per_text: int = 4, seed: int = 1) -> ByteNetwork:
    """Fit the network on up to ``per_text`` windows of each labelled text, with Adam on the log loss."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    index = {x: i for i, x in enumerate(languages)}
    windows, owner, filled = text_windows(texts)
    order = rng.permutation(len(windows))
    rank = np.empty(len(order), np.int64)
    by_owner = order[np.argsort(owner[order], kind="stable")]
    rank[by_owner] = np.arange(len(order)) - np.searchsorted(owner[by_owner], owner[by_owner])
    use = (rank < per_text) & (filled > 0.1)
    windows, answers = windows[use], np.array([index[labels[i]] for i in owner[use]], np.int64)
    net = ByteNetwork(
        languages,
        [(rng.normal(size=(w, 256, FILTERS)) * 0.3).astype(np.float32) for w in WIDTHS],
        (rng.normal(size=(len(WIDTHS) * FILTERS, len(languages))) * 0.1).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    parts = [*net.filters, net.weights, net.bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for i in range(0, len(order), TILE):
            x, y = windows[order[i : i + TILE]], answers[order[i : i + TILE]]
            pooled, responses = net.pooled(x)
            error = net.probabilities(pooled)
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            active = np.maximum(pooled, 0)
            back = (error @ net.weights.T) * (pooled > 0)
            slopes = []
            for k, (table, response) in enumerate(zip(net.filters, responses)):
                # Only the bytes under the strongest response move a filter.
                place = response.argmax(axis=1)
                own = back[:, k * FILTERS : (k + 1) * FILTERS]
                slope = np.zeros_like(table)
                for j in range(len(table)):
                    np.add.at(slope[j], (np.take_along_axis(x, place + j, axis=1), np.arange(FILTERS)), own)
                slopes.append(slope)
            step += 1
            rate = 0.01 * (1 - 0.1**step) ** 0.5
            for part, slope, (m, v) in zip(parts, [*slopes, active.T @ error, error.sum(axis=0)], moments):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope**2 - v)
                part -= rate * m / (np.sqrt(v) + 1e-7)
    return net


def fit_language_model(docs: DataFrame, size: int = TRAINING_TEXTS) -> ByteNetwork | None:
    """Train on at most ``size`` texts of ``docs`` with a ``lang``; None if there is none.

    Documents set aside by ``sampling.held_out`` are not used.
    """
    rows = docs.select("doc_id", "text", "lang").filter(~held_out(F.col("doc_id")) & F.expr("lang is not null and text <> ''"))
    sample = bounded_sample(rows, size, "doc_id", "text").collect()
    return train_network([r.text.encode() for r in sample], [r.lang for r in sample]) if sample else None


def identify_language(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, its probability.

    A null text, or one without a letter, is ``und`` with score 0, and so is
    every text if there is no ``network``.  Columns of ``docs`` with these
    names are replaced, all others stay.
    """
    new = ("lang_pred", "lang_score")

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = Texts(batch["text"])
            names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            for begin, end in blocks(texts) if network else ():
                own = texts[begin:end]
                found = network.text_probabilities(own)
                for i, best in enumerate(found.argmax(axis=1)):
                    if any(c.isalpha() for c in own[i].decode()):
                        names[begin + i], scores[begin + i] = network.languages[best], min(1.0, found[i, best])
            kept = [c for c in batch.schema.names if c not in new]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(names), pa.array(scores)], names=[*kept, *new])

    fields = [f for f in docs.schema.fields if f.name not in new]
    added = [T.StructField(new[0], T.StringType()), T.StructField(new[1], T.DoubleType())]
    return docs.mapInArrow(run, T.StructType([*fields, *added]))
