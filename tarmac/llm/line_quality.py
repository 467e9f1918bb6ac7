"""Document quality from a linear-chain conditional random field over lines.

Each line of a text is good or bad.  Evidence comes from the line's own
characters and words and from those of its neighbours; transition weights
express that good and bad lines come in runs.  The forward-backward algorithm
gives every line's probability of being good, and the mean over lines,
weighted by their length, is turned into the document's score.  Labels exist
for documents only, so lines of bad documents that look like lines of good
ones are learned as good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.sampling import bounded_sample, draw, held_out
from tarmac.llm.words import Texts, WordHasher, blocks, frees_memory

# Byte classes whose shares describe a line.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"#$%&*<>@[\\]^_{|}~",
    b"!?",
    b".,;:'\"()-",
    bytes(range(128, 256)),
)
# Labelled texts that the model is trained on, at most.
TRAINING_TEXTS = 3_000
# Words of usual text that a line's shares are smoothed with.
USUAL_WORDS = 5


class LineReader:
    """Lines with at least one word, as numbers."""

    def __init__(self):
        self.hasher = WordHasher()
        self.classes = np.zeros((len(BYTE_CLASSES), 256), bool)
        for row, members in zip(self.classes, BYTE_CLASSES):
            row[list(members)] = True

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(features of each line with its neighbours', bytes of each line, first line of each text and the total)."""
        data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        words, starts, _ = self.hasher.words(texts)
        ends = np.flatnonzero(data == 10) + 1
        begins = np.concatenate(([0], ends[:-1]))
        first_word, last_word = np.searchsorted(starts, begins), np.searchsorted(starts, ends)
        used = last_word > first_word
        begins, ends, first_word, last_word = (x[used] for x in (begins, ends, first_word, last_word))
        size, count = ends - begins, last_word - first_word

        def per_line(marks: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
            sums = np.concatenate(([0], np.cumsum(marks, dtype=np.int32)))
            return sums[hi] - sums[lo]

        repeated = np.concatenate((words[1:] == words[:-1], [False])) if len(words) else np.zeros(0, bool)
        # Some usual text is added to each line: a few words alone say little.
        shares = [per_line(row[data], begins, ends) / (size + 6 * USUAL_WORDS) for row in self.classes]
        shares += [
            per_line(repeated, first_word, last_word) / (count + USUAL_WORDS),
            (size + 6 * USUAL_WORDS) / (count + USUAL_WORDS) / 10,
        ]
        own = np.stack(shares, axis=1)
        edges = np.concatenate(([0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)))
        firsts = np.searchsorted(begins, edges)
        before, after = np.zeros_like(own), np.zeros_like(own)
        before[1:], after[:-1] = own[:-1], own[1:]
        inner = firsts[:-1][np.diff(firsts) > 0]
        before[inner] = own[inner]
        last = firsts[1:][np.diff(firsts) > 0] - 1
        after[last] = own[last]
        return np.concatenate((own, before, after, np.ones((len(own), 1))), axis=1), size, firsts


@dataclass
class LineModel:
    """``weights`` of the evidence for a good line; ``stay`` for remaining bad or good; then the document score."""

    weights: np.ndarray
    stay: np.ndarray = field(default_factory=lambda: np.zeros(2))
    slope: float = 1.0
    offset: float = 0.0
    empty_score: float = 0.0

    def messages(self, evidence: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of a good line from the lines up to it, and from those after it, for all texts at once."""
        bad, good = self.stay
        through = lambda x: np.logaddexp(x + good, 0) - np.logaddexp(x, bad)
        forward, backward = evidence.copy(), np.zeros_like(evidence)
        lengths = np.diff(firsts)
        order = np.argsort(-lengths, kind="stable")
        begin, end, lengths = firsts[:-1][order], firsts[1:][order] - 1, lengths[order]
        for t in range(1, int(lengths[0]) if len(lengths) else 0):
            n = np.searchsorted(-lengths, -t)
            at = begin[:n] + t
            forward[at] += through(forward[at - 1])
            at = end[:n] - t
            backward[at] = through(backward[at + 1] + evidence[at + 1])
        return forward, backward

    def good_share(self, features: np.ndarray, size: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Length-weighted mean probability of a good line; NaN for a text without lines."""
        forward, backward = self.messages(features @ self.weights, firsts)
        sums = np.concatenate(([0.0], np.cumsum(size / (1 + np.exp(-forward - backward)))))
        total = np.concatenate(([0.0], np.cumsum(size, dtype=float)))
        with np.errstate(invalid="ignore"):
            return (sums[firsts[1:]] - sums[firsts[:-1]]) / (total[firsts[1:]] - total[firsts[:-1]])

    def scores(self, share: np.ndarray) -> np.ndarray:
        return np.where(np.isnan(share), self.empty_score, 1 / (1 + np.exp(-self.slope * share - self.offset)))


def _fit(parts: list[np.ndarray], slopes, steps: int, rate: float = 0.05) -> None:
    """Adam on ``parts`` in place; ``slopes()`` gives the gradients of the loss."""
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    for step in range(1, steps + 1):
        for part, slope, (m, v) in zip(parts, slopes(), moments):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            part -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def train_line_model(texts: list[bytes], labels: list[int], steps: int = 120) -> LineModel:
    """Fit the field and the document score on texts labelled 1 (good) or 0."""
    reader = LineReader()
    parts = [reader.read(texts[begin:end]) for begin, end in blocks(texts)] or [reader.read([])]
    features, size = (np.concatenate([part[i] for part in parts]) for i in (0, 1))
    firsts = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(part[2]) for part in parts]))))
    answers = np.array(labels, float)
    model = LineModel(np.zeros(features.shape[1]))
    has_lines = np.diff(firsts) > 0
    # One pseudo-document of either label keeps the score of empty texts off 0 and 1.
    empty = answers[~has_lines]
    model.empty_score = float((empty.sum() + 0.5) / (len(empty) + 2))
    if not len(features):
        return model
    target = np.repeat(answers, np.diff(firsts))
    # Both labels weigh the same here, so that rare kinds of bad lines are not taken for good ones.
    weight = size * np.where(target == 1, 0.5 / max(1, size[target == 1].sum()), 0.5 / max(1, size[target == 0].sum()))
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))

    def alone():
        return [features.T @ (weight * (sigmoid(features @ model.weights) - target)) + 1e-5 * model.weights]

    _fit([model.weights], alone, 5 * steps, rate=0.2)
    target = np.maximum(target, features @ model.weights > 0).astype(float)
    follows = np.ones(len(target), bool)
    follows[firsts[:-1][has_lines]] = False
    at = np.flatnonzero(follows)

    def chained():
        evidence = features @ model.weights
        forward, backward = model.messages(evidence, firsts)
        both = forward[at - 1] + model.stay[1] + evidence[at] + backward[at]
        neither = np.full(len(at), model.stay[0])
        total = np.logaddexp(np.logaddexp(both, neither), np.logaddexp(forward[at - 1], evidence[at] + backward[at]))
        stay = np.array([
            (np.exp(neither - total) - (1 - target[at]) * (1 - target[at - 1])).sum(),
            (np.exp(both - total) - target[at] * target[at - 1]).sum(),
        ])
        return [
            features.T @ (sigmoid(forward + backward) - target) / len(target) + 1e-5 * model.weights,
            stay / len(target) + 1e-3 * model.stay,
        ]

    _fit([model.weights, model.stay], chained, steps)
    share, known = model.good_share(features, size, firsts)[has_lines], answers[has_lines]
    line = np.array([5.0, -2.5])

    def document():
        error = sigmoid(line[0] * share + line[1]) - known
        return [np.array([(error * share).mean(), error.mean()]) + 1e-5 * line]

    _fit([line], document, 5 * steps, rate=0.1)
    model.slope, model.offset = map(float, line)
    return model


def fit_quality_model(docs: DataFrame, labels: DataFrame, size: int = TRAINING_TEXTS) -> LineModel | None:
    """Fit the model on at most ``size`` texts of ``docs`` that ``labels`` (``doc_id``, ``quality``) covers.

    Documents set aside by ``sampling.held_out`` are not used.  None without a
    labelled document.
    """
    known = labels.filter(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1)).groupBy("doc_id")
    texts = docs.select("doc_id", "text", draw("doc_id", "text").alias("drawn"))
    rows = texts.join(known.agg(F.max("quality").alias("quality")), "doc_id")
    sample = bounded_sample(rows, size, "doc_id", "text", drawn="drawn").collect()
    return train_line_model([(r.text or "").encode() for r in sample], [r.quality for r in sample]) if sample else None


def score_quality(docs: DataFrame, model: LineModel | None) -> DataFrame:
    """``docs`` with ``quality_score`` between 0 and 1, higher for better texts.

    Null texts and texts without words get the share of good ones among such
    texts in training.  Without a ``model`` every score is 0.5.  A column of
    ``docs`` named ``quality_score`` is replaced, all others stay.
    """

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = LineReader()
        for batch in batches:
            texts = Texts(batch["text"])
            scores = np.full(len(texts), 0.5)
            for begin, end in blocks(texts) if model else ():
                scores[begin:end] = model.scores(model.good_share(*reader.read(texts[begin:end])))
            kept = [c for c in batch.schema.names if c != "quality_score"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(scores)], names=[*kept, "quality_score"])

    fields = [f for f in docs.schema.fields if f.name != "quality_score"]
    return docs.mapInArrow(run, T.StructType([*fields, T.StructField("quality_score", T.DoubleType())]))
