"""Removing passages that an earlier document already has, by level-wise doubling.

A window of ``window`` words can repeat only if every shorter window in it
repeats.  So each long window first stands for its *representative*, the short
window in it with the smallest hash: equal windows have equal
representatives, and neighbouring windows mostly share one, which leaves some
seven short windows for every hundred words.  Representatives that occur in a
single document are dropped with the windows that they stand for; what is left
is extended to twice the length and tested again, until the full length is
reached or no candidate survives.  Only at the last level are single windows
compared, and only those inside passages already known to repeat.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.scratch import Scratch
from tarmac.llm.words import Texts, WordHasher, blocks, frees_memory, text_key

WINDOW_WORDS = 50
# Share of all candidate rows from which on a single hash is joined without moving its rows.
HOT_SHARE = 1e-4


def level_lengths(window: int, first: int) -> list[int]:
    """Window lengths from ``first``, doubled up to ``window``."""
    out = [min(first, window)]
    while out[-1] < window:
        out.append(min(2 * out[-1], window))
    return out


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    if reach < width:
        values = np.minimum(values[: len(values) - width + reach], values[width - reach :])
    return values


def _representatives(hasher: WordHasher, words: np.ndarray, length: int, window: int) -> np.ndarray:
    """For every window of one document, the smallest hash of a ``length``-word window in it."""
    if len(words) < window:
        return np.zeros(0, np.int64)
    return _sliding_min(hasher.windows(words, length), window - length + 1).view(np.int64)


def _emit(lengths: list[int], window: int):
    """Arrow function giving the candidates of the last of ``lengths``.

    With more than one length the input carries ``alive``, the surviving
    representatives of the length before.  At full length every window is a
    row with its place; before that, every distinct representative is.
    """
    length, before = lengths[-1], lengths[-2] if len(lengths) > 1 else None

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            texts = Texts(batch["text"])
            for begin, end in blocks(texts):
                words, _, firsts = hasher.words(texts[begin:end])
                rows, hashes, places = [], [], []
                for i in range(begin, end):
                    own = words[firsts[i - begin] : firsts[i - begin + 1]]
                    found = _representatives(hasher, own, length, window)
                    place = np.arange(len(found), dtype=np.int32)
                    if before:
                        alive = batch["alive"][i].values.to_numpy()
                        place = place[np.isin(_representatives(hasher, own, before, window), alive)]
                        found = found[place]
                    if length < window:
                        found = np.unique(found)
                        place = np.zeros(len(found), np.int32)
                    rows.append(np.full(len(found), i))
                    hashes.append(found)
                    places.append(place)
                picked = batch.select(["doc_id", "text_key"]).take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays(
                    [*picked.columns, pa.array(np.concatenate(hashes)), pa.array(np.concatenate(places))],
                    names=["doc_id", "text_key", "hash", "place"],
                )

    return run


NEW_COLUMNS = ("n_words", "n_removed", "kept_text")


def _without(text: bytes, gone: np.ndarray) -> bytes:
    """``text`` without its ``gone`` words and the white space after each, everything else as it was."""
    spans = [m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+\s*", text)]
    return text[: spans[0][0]] + b"".join(text[a:b] for (a, b), out in zip(spans, gone) if not out)


def _cut(window: int, keep_layout: bool):
    """Arrow function removing the words covered by the windows that start at ``places``."""

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept_texts = [], [], []
            for text, places in zip(Texts(batch["text"]), batch["_places"].to_pylist()):
                words = text.split()
                counts.append(len(words))
                if places:
                    edges = np.zeros(len(words) + 1, np.int64)
                    starts = np.unique(places)
                    edges[starts] += 1
                    edges[starts + window] -= 1
                    gone = np.cumsum(edges[:-1]) > 0
                    words = [words[i] for i in np.flatnonzero(~gone)]
                removed.append(counts[-1] - len(words))
                kept_texts.append((_without(text, gone) if places else text) if keep_layout else b" ".join(words))
            columns = [c for c in batch.schema.names if c not in ("_places", *NEW_COLUMNS)]
            new = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept_texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), *new], names=[*columns, *NEW_COLUMNS])

    return run


def _with_first_owner(found: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Rows of ``found`` whose ``hash`` several documents have, with the smallest ``doc_id`` of these.

    A passage that very many documents share would bring all their rows to one
    task.  The few hashes that have more than a ``HOT_SHARE`` of all rows are
    broadcast instead, and their rows stay where they are.
    """
    owners = found.groupBy("hash").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"), F.count(F.lit(1)).alias("n")
    )
    owners = scratch.store(owners.filter("first_doc < last_doc").drop("last_doc"), name)
    is_hot = F.col("n") > HOT_SHARE * found.count()
    # At most 1 / HOT_SHARE hashes.
    hot = F.broadcast(owners.filter(is_hot).drop("n"))
    usual = found.join(hot.select("hash"), "hash", "left_anti").join(owners.filter(~is_hot).drop("n"), "hash")
    return usual.unionByName(found.join(hot, "hash"))


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, first_length: int | None = None, keep_layout: bool = False
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes if a window of ``window`` words covers it whose word sequence
    also starts in a document with a smaller ``doc_id``; windows are judged on
    the texts as given.  ``first_length`` is the shortest window length tested
    (half of ``window`` unless given).  ``kept_text`` has the remaining words
    joined by single spaces, or with ``keep_layout`` the white space that they had.

    Null and empty texts have no words.  A row without ``doc_id`` neither
    loses words nor costs others any.  Rows with equal ``doc_id`` do not cut
    each other.  Columns of ``docs`` named like new ones are replaced, all others
    stay.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "passages")
    texts = docs.select("doc_id", "text", text_key(F.col("text")).alias("text_key"))
    key = ["doc_id", "text_key"]
    candidates = texts.filter(F.col("doc_id").isNotNull())
    lengths = level_lengths(window, first_length or max(1, -(-window // 2)))
    for level in range(len(lengths)):
        found = candidates.mapInArrow(
            _emit(lengths[: level + 1], window), "doc_id long, text_key long, hash long, place int"
        )
        last = lengths[level] == window
        found = scratch.store(found if last else found.drop("place"), f"level_{level}")
        repeated = _with_first_owner(found, scratch, f"owners_{level}")
        if last:
            places = repeated.filter("doc_id > first_doc").groupBy(*key).agg(F.collect_list("place").alias("_places"))
            break
        alive = scratch.store(repeated.groupBy(*key).agg(F.collect_list("hash").alias("alive")), f"alive_{level}")
        scratch.drop(f"level_{level}")
        candidates = texts.join(alive, key)
    renamed = places.withColumnsRenamed({"doc_id": "_doc", "text_key": "_key"})
    same = (F.col("doc_id") == F.col("_doc")) & (text_key(F.col("text")) == F.col("_key"))
    kept = [f for f in docs.schema.fields if f.name not in NEW_COLUMNS]
    new = [T.StructField(name, kind) for name, kind in zip(NEW_COLUMNS, (T.LongType(), T.LongType(), T.StringType()))]
    matched = docs.join(renamed, same, "left").select(*[f.name for f in kept], "_places")
    return matched.mapInArrow(_cut(window, keep_layout), T.StructType([*kept, *new]))
