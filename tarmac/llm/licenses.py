"""Finding licence notices in texts with a positional index of rare words.

Every word of a known notice has postings: which notice has it, and where.  A
text looks up those of its words that are the rarest of some notice, rare
meaning found in few documents.  Postings that agree on where the notice would
start are one place, so a quoted word here and there counts for nothing.  The
notice's key phrases must then stand at their places, give or take a few words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.words import LETTERS_AND_DIGITS, Texts, WordHasher, blocks, frees_memory

# Names of licences as they stand in running text, and their labels.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Label, notice and key phrases.  The notices are the public ones that their licences ask for.
NOTICES = [
    ("mit", "Released under the MIT License", ["mit license"]),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without limitation'
        " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ["permission is hereby granted free of charge", "to deal in the software without restriction"],
    ),
    ("apache", "Licensed under the Apache License, Version 2.0", ["apache license version 2"]),
    (
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0",
        ["except in compliance with the license", "apache org licenses"],
    ),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", ["gnu general public license"]),
    (
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the"
        " Free Software Foundation, either version 3 of the License, or (at your option) any later version",
        ["redistribute it and or modify it", "gnu general public license"],
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
        ["source and binary forms", "provided that the following conditions"],
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies",
        ["for any purpose with or without fee", "permission notice appear in all copies"],
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ["subject to the terms of the mozilla public license"],
    ),
    ("cc-by", "Licensed under CC BY 4.0", ["cc by 4 0"]),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", ["cc by sa"]),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", ["cc by nc"]),
]
# Distinct words of a notice that are looked up, the rarest ones, and the share of them that must agree on a place.
RARE_WORDS, LEAST_AGREEING = 8, 0.5
# Words by which a key phrase may be off its place.
SLACK = 5
# Score of a text that names a licence without its notice.
NAMED_SCORE = 0.5


def _hasher() -> WordHasher:
    return WordHasher(lower=True, word_bytes=LETTERS_AND_DIGITS)


def _hashes(text: str) -> np.ndarray:
    return _hasher().words([text.encode()])[0]


def document_frequency(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """In how many texts of ``docs`` each of the sorted word hashes ``words`` occurs."""

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = _hasher(), np.zeros(len(words), np.int64)
        for batch in batches:
            texts = Texts(batch["text"])
            for begin, end in blocks(texts):
                found, _, firsts = hasher.words(texts[begin:end])
                at = np.searchsorted(words, found).clip(max=len(words) - 1)
                known = np.flatnonzero(words[at] == found)
                owner = np.searchsorted(firsts, known, side="right")
                total += np.bincount(np.unique(owner * len(words) + at[known]) % len(words), minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(words))), pa.array(total)], names=["word", "n"])

    out = np.zeros(len(words), np.int64)
    for row in docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        out[row.word] = row.n
    return out


@dataclass
class NoticeIndex:
    """Postings of rare words, sorted by ``word``: the ``notice`` that has it and its ``place`` there."""

    word: np.ndarray
    notice: np.ndarray
    place: np.ndarray
    notices: list[np.ndarray]
    labels: list[str]
    # For each notice, how many different rare words must agree, and its phrases with their places.
    needed: np.ndarray
    phrases: list[list[tuple[int, np.ndarray]]]


def index_notices(docs: DataFrame, notices: list[tuple[str, str, list[str]]] = NOTICES) -> NoticeIndex:
    """Index ``notices`` by those of their words that the fewest of ``docs`` have."""
    texts = [_hashes(text) for _, text, _ in notices]
    vocabulary = np.unique(np.concatenate(texts))
    frequency = document_frequency(docs, vocabulary)
    postings, needed, phrases = [], [], []
    for i, (own, (_, _, keys)) in enumerate(zip(texts, notices)):
        distinct = np.unique(own)
        rare = distinct[np.argsort(frequency[np.searchsorted(vocabulary, distinct)], kind="stable")][:RARE_WORDS]
        postings += [(w, i, place) for place, w in enumerate(own) if w in rare]
        needed.append(max(2, math.ceil(LEAST_AGREEING * len(rare))))
        windows = [(key, np.lib.stride_tricks.sliding_window_view(own, len(key))) for key in map(_hashes, keys)]
        phrases.append([(int((w == key).all(axis=1).argmax()), key) for key, w in windows])
    word, notice, place = (np.array(x) for x in zip(*sorted(postings)))
    return NoticeIndex(word, notice, place, texts, [n[0] for n in notices], np.array(needed), phrases)


def _phrase_places(words: np.ndarray, owner: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the words of ``phrase`` stand one after the other in one text."""
    at = np.flatnonzero(words[: max(0, len(words) - len(phrase) + 1)] == phrase[0])
    for i in range(1, len(phrase)):
        at = at[words[at + i] == phrase[i]]
    return at[owner[at] == owner[at + len(phrase) - 1]]


class NoticeFinder:
    """Verified notices in blocks of texts."""

    def __init__(self, index: NoticeIndex):
        self.index = index

    def _candidates(self, words: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Rows of text, notice and start on which enough different rare words agree."""
        index = self.index
        lo, hi = (np.searchsorted(index.word, words, side=side) for side in ("left", "right"))
        hits = np.flatnonzero(hi > lo)
        counts = (hi - lo)[hits]
        posting = np.repeat(lo[hits] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        at = np.repeat(hits, counts)
        rows = np.stack([owner[at], index.notice[posting], at - index.place[posting]], axis=1)
        # A word that the notice has twice can agree on one start only once, since a start fixes its place.
        places, agreeing = np.unique(rows, axis=0, return_counts=True)
        return places[agreeing >= index.needed[places[:, 1]]]

    def find(self, words: np.ndarray, firsts: np.ndarray) -> list[tuple[int, str, float]]:
        """(text, label, share of the notice's words that stand at their places) for every verified notice."""
        owner = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        found = []
        for text, notice, start in self._candidates(words, owner).tolist():
            first, last = int(firsts[text]), int(firsts[text + 1])
            own = words[first:last]
            near = lambda place, key: own[max(0, start - first + place - SLACK) : start - first + place + SLACK + len(key)]
            inside = lambda part, key: len(_phrase_places(part, np.zeros(len(part)), key)) > 0
            if all(inside(near(place, key), key) for place, key in self.index.phrases[notice]):
                template = self.index.notices[notice]
                at = start + np.arange(len(template))
                there = (at >= first) & (at < last)
                found.append((text, self.index.labels[notice], float((words[at[there]] == template[there]).sum() / len(template))))
        return found


NEW_COLUMNS = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def scan_licenses(docs: DataFrame, index: NoticeIndex, names: dict[str, str] = NAMES) -> DataFrame:
    """``docs`` without ``text``, with what each text says about its licence.

    ``n_base`` counts the places where a phrase of ``names`` stands, and
    ``first_word`` and ``last_word`` are the first and last of them, null
    without any.  ``base_labels`` are the labels of these phrases; ``labels``
    adds those of the notices found.  Both are sorted and joined by commas,
    empty without a label.  ``score`` is the share of the best notice's words
    found at their places, and at least a half where a licence is named.

    Null and empty texts have no words and score 0.  A text is read whole, and
    memory follows the longest one.  Columns of ``docs`` named like new ones
    are replaced, all others stay; repeated rows are all returned, and an
    empty table gives an empty result.
    """
    phrases = [(_hashes(phrase), label) for phrase, label in names.items()]
    kept = [f for f in docs.schema.fields if f.name not in ("text", *NEW_COLUMNS)]
    kinds = (*[T.LongType()] * 4, *[T.StringType()] * 2, T.DoubleType())

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, finder = _hasher(), NoticeFinder(index)
        for batch in batches:
            texts, rows = Texts(batch["text"]), []
            for begin, end in blocks(texts):
                words, _, firsts = hasher.words(texts[begin:end])
                owner = np.repeat(np.arange(end - begin), np.diff(firsts))
                places = [[] for _ in range(begin, end)]
                base = [set() for _ in range(begin, end)]
                for phrase, label in phrases:
                    for at in _phrase_places(words, owner, phrase).tolist():
                        places[owner[at]].append(at - int(firsts[owner[at]]))
                        base[owner[at]].add(label)
                labels, scores = [set(x) for x in base], [NAMED_SCORE if x else 0.0 for x in base]
                for text, label, share in finder.find(words, firsts):
                    labels[text].add(label)
                    scores[text] = max(scores[text], share)
                rows += [
                    (n, len(p), min(p, default=None), max(p, default=None), ",".join(sorted(b)), ",".join(sorted(x)), score)
                    for n, p, b, x, score in zip(np.diff(firsts).tolist(), places, base, labels, scores)
                ]
            new = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate([pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()])]
            names_kept = [f.name for f in kept]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names_kept), *new], names=[*names_kept, *NEW_COLUMNS])

    return docs.mapInArrow(run, T.StructType([*kept, *map(T.StructField, NEW_COLUMNS, kinds)]))
