"""Drawing the documents that look most like a target collection, by importance resampling.

A feature is a run of words, and its bucket the CRC-32 of its bytes modulo the
number of buckets.  How much likelier a bucket is in the target than in the
documents is its gain; the gains of a document's features make up its weight,
and adding Gumbel noise to the weights turns the highest scores into a sample
without replacement.

Words are read by an Aho-Corasick automaton.  Its dictionary holds the
distinct words of a block of texts between two delimiters, and every word
carries its CRC-32 and length.  The CRC-32 of a run of words is composed from
those of neighbouring words, so no run is ever built as a string.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.scratch import Scratch
from tarmac.llm.words import LETTERS_AND_DIGITS, LOWER_CASE, Texts, blocks, frees_memory

BUCKETS = 10_000
# Documents with fewer words are never drawn.
LEAST_WORDS = 20
# Every byte outside of words becomes the delimiter, and A to Z lower case.
DELIMITED = bytes(c if i in LETTERS_AND_DIGITS else 32 for i, c in enumerate(LOWER_CASE))


class CrcComposer:
    """CRC-32 of joined byte strings from the CRC-32 and length of each, for whole arrays."""

    def __init__(self):
        byte = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            byte = (byte >> 1) ^ np.where(byte & 1, np.uint32(0xEDB88320), np.uint32(0))
        bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
        # What appending 1, 2, 4, ... zero bytes makes of each single bit; any other value is a sum of bits.
        self._steps = [(bits >> 8) ^ byte[bits & 255]]
        for _ in range(31):
            self._steps.append(self._apply(self._steps[-1], self._steps[-1]))

    @staticmethod
    def _apply(step: np.ndarray, crc: np.ndarray) -> np.ndarray:
        return reduce(np.bitwise_xor, (((crc >> i) & 1) * step[i] for i in range(32)))

    def join(self, crc: np.ndarray, then: np.ndarray, length: np.ndarray) -> np.ndarray:
        """CRC-32 after strings with ``crc`` are followed by ones with CRC-32 ``then`` and ``length``."""
        for i in range(int(length.max(initial=0)).bit_length()):
            crc = np.where((length >> i) & 1, self._apply(self._steps[i], crc), crc)
        return crc ^ then


class FeatureReader:
    """Buckets of all runs of 1 to ``most_words`` words."""

    def __init__(self, most_words: int, buckets: int):
        self.most_words, self.buckets = most_words, buckets
        self.composer = CrcComposer()

    def words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(CRC-32 of each word, its length, first word of each text and the total)."""
        import ahocorasick

        joined = b" " + b" ".join(texts).translate(DELIMITED) + b" "
        distinct = list(set(joined.split()))
        crcs = np.fromiter(map(zlib.crc32, distinct), np.uint32, len(distinct))
        lengths = np.fromiter(map(len, distinct), np.int64, len(distinct))
        edges = np.cumsum([0, *(len(t) + 1 for t in texts)])
        if not distinct:
            return crcs, lengths, np.zeros(len(edges), np.int64)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, word in enumerate(distinct):
            automaton.add_word(f" {word.decode('latin-1')} ", i)
        automaton.make_automaton()
        found = np.fromiter(automaton.iter(joined.decode("latin-1")), [("end", np.int64), ("word", np.int64)])
        return crcs[found["word"]], lengths[found["word"]], np.searchsorted(found["end"], edges, side="right")

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(bucket of each feature, text of each feature, words of each text)."""
        crcs, lengths, firsts = self.words(texts)
        counts = np.diff(firsts)
        owner = np.repeat(np.arange(len(texts)), counts)
        run, runs, owners = crcs, [crcs], [owner]
        space = np.uint32(zlib.crc32(b" "))
        for n in range(1, self.most_words):
            run = self.composer.join(run[:-1], space, np.ones(max(0, len(run) - 1), np.int64))
            run = self.composer.join(run, crcs[n:], lengths[n:])
            inside = owner[n:] == owner[: len(owner) - n] if n < len(owner) else np.zeros(0, bool)
            runs.append(run[inside])
            owners.append(owner[n:][inside])
        return np.concatenate(runs).astype(np.int64) % self.buckets, np.concatenate(owners), counts


def bucket_counts(texts: DataFrame, most_words: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of column ``text`` fall into each bucket; tasks send one row for each bucket at most."""

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, total = FeatureReader(most_words, buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            column = Texts(batch["text"])
            for begin, end in blocks(column):
                total += np.bincount(reader.read(column[begin:end])[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    found = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in found.collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the documents, rounded down."""
    buckets, in_documents, in_target = len(documents), int(documents.sum()), int(target.sum())
    ratio = lambda s, t: ((t + 1) * (in_documents + buckets)) / ((s + 1) * (in_target + buckets))
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(documents.tolist(), target.tolist())])


def weigh_documents(docs: DataFrame, gains: np.ndarray, most_words: int = 1) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the sum of its features' gains, for each document."""

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = FeatureReader(most_words, len(gains))
        for batch in batches:
            column = Texts(batch["text"])
            figures = np.zeros((3, len(column)), np.int64)
            for begin, end in blocks(column):
                found, owner, counts = reader.read(column[begin:end])
                # Sums of whole numbers below 2^53 are exact in doubles.
                sums = [np.bincount(owner, weights, end - begin) for weights in (None, gains[found])]
                figures[:, begin:end] = [counts, *sums]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, figures)], names=["doc_id", "n_words", "n_features", "weight"]
            )

    figures = [T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight")]
    return docs.select("doc_id", "text").mapInArrow(run, T.StructType([docs.schema["doc_id"], *figures]))


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a standard Gumbel variable, rounded down, always the same for one ``doc_id`` and ``seed``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(2.0**32))))


def _with_position(rows: DataFrame, scratch: Scratch, *order: Column) -> DataFrame:
    """``rows`` with ``position`` from 1 in the given order: ranges are sorted apart, then shifted by the sizes of those before."""
    in_range = F.monotonically_increasing_id()
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("position", in_range)
    stored = scratch.store(ranged, "ranked")
    part = F.shiftright("position", 33)
    sizes = sorted(map(tuple, stored.groupBy(part.alias("part")).count().collect()))
    # One row for each shuffle partition.
    before = [(p, sum(n for _, n in sizes[:i])) for i, (p, _) in enumerate(sizes)]
    shifts = rows.sparkSession.createDataFrame(before, "part long, shift long")
    place = F.col("position").bitwiseAND(2**33 - 1) + F.col("shift") + 1
    return stored.withColumn("part", part).join(F.broadcast(shifts), "part").withColumn("position", place)


def resample_to_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    most_words: int = 1,
    buckets: int = BUCKETS,
    least_words: int = LEAST_WORDS,
    seed: int = 2024,
) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    ``percent`` of the documents with at least ``least_words`` words are
    drawn: those with the highest scores, ties to the smaller ``doc_id``;
    ``rank`` counts them from 1 and is null for all others.  Both tables need
    a column ``text``; other columns than ``doc_id`` are not read.

    Null and empty texts have no features and weight 0.  Repeated rows are
    all returned and drawn one by one.  Without a target text every bucket
    counts as equally likely there; without documents the result is empty.
    A text is read whole, and memory follows the longest one.
    """
    gains = bucket_gains(bucket_counts(docs, most_words, buckets), bucket_counts(target, most_words, buckets))
    scored = weigh_documents(docs, gains, most_words).select(
        "doc_id",
        "n_features",
        "weight",
        (F.col("weight") + gumbel_noise(F.col("doc_id"), seed)).alias("score"),
        (F.col("n_words") >= least_words).alias("eligible"),
    )
    order = [F.desc("eligible"), F.desc("score"), F.asc("doc_id")]
    scratch = Scratch(docs.sparkSession, "resampling")
    # Finding ranges reads its input twice, which must not mean scanning the texts again.
    placed = _with_position(scratch.store(scored, "scored"), scratch, *order)
    drawn = placed.filter("eligible").count() * percent // 100
    rank = F.when(F.col("eligible") & (F.col("position") <= drawn), F.col("position"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
