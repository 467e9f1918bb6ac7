"""Resampling, licence scans and source divergence against brute force, on rows built here."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from tarmac.llm import divergence, licenses, passages, resampling
from tarmac.llm.scratch import Scratch

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, score string, n_words string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents with repeated rows, nulls, odd characters and a source that holds most of them."""
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abCdÉ世09 ", k=rng.randint(1, 6))) for _ in range(150)]
    prose = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", ". ", "\n", "-", "\x00"]) for _ in range(n))
    texts = [prose(rng.randint(1, 90)) for _ in range(300)] + ["", " .\n", None, "x", prose(30_000), "Ünïcode É"]
    sources = ["s0", "s0", "s0", "s1", "s2", "é", None]
    out = [(i, t, rng.choice(["en", "en", "de", None]), rng.choice(sources), "s", "w") for i, t in enumerate(texts)]
    return out + [out[5], out[5], (None, "a b c", "fr", "only", None, None), (None,) * 6]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


@pytest.mark.parametrize("most_words", [1, 3])
def test_resampling(spark, docs, rows, most_words):
    target = ["Abc d. é 世", None, rows[0][1], rows[1][1], ""]

    def buckets(text):
        words = words_of(text)
        runs = (" ".join(words[i : i + n]) for n in range(1, most_words + 1) for i in range(len(words) - n + 1))
        return [zlib.crc32(run.encode()) % 500 for run in runs]

    s, t = Counter(), Counter()
    for row in rows:
        s.update(buckets(row[1]))
    for text in target:
        t.update(buckets(text))
    n_s, n_t = s.total() + 500, t.total() + 500
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in range(500)}
    scored = []
    for doc_id, text, *_ in rows:
        own = buckets(text)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        scored.append((doc_id, len(own), weight, score, len(words_of(text)) >= 20))
    eligible = sorted((r for r in scored if r[4]), key=lambda r: (-r[3], r[0]))
    drawn = eligible[: len(eligible) * 30 // 100]
    want = [(*r[:4], i) for i, r in enumerate(drawn, 1)]
    want += [(*r[:4], None) for r in eligible[len(drawn) :] + [r for r in scored if not r[4]]]
    found = resampling.resample_to_target(docs, spark.createDataFrame([(x,) for x in target], "text string"), 30, most_words, 500)
    assert len(drawn) > 50
    assert Counter(map(tuple, found.collect())) == Counter(want)


def test_composed_checksums():
    rng = random.Random(1)
    composer = resampling.CrcComposer()
    a, b = ([rng.randbytes(rng.choice([0, 1, 3, 300, 70_000])) for _ in range(40)] for _ in range(2))
    import numpy as np

    crcs = [np.array([zlib.crc32(x) for x in side], np.uint32) for side in (a, b)]
    assert composer.join(*crcs, np.array([len(x) for x in b])).tolist() == [zlib.crc32(x + y) for x, y in zip(a, b)]


def base_figures(text: str | None) -> tuple:
    words, places, labels = words_of(text), [], set()
    for phrase, label in licenses.NAMES.items():
        key = phrase.split()
        found = [i for i in range(len(words)) if words[i : i + len(key)] == key]
        places += found
        labels |= {label} if found else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def test_licence_names(spark, docs, rows):
    texts = ["MIT license, mit\nLicense; the Apache License", "General Public", "public License general", "mit", "license mit license"]
    extra = [(1000 + i, t, "en", "s", "x", "y") for i, t in enumerate(texts)]
    both = docs.unionByName(spark.createDataFrame(extra, SCHEMA).coalesce(1))
    found = licenses.scan_licenses(both, licenses.index_notices(both))
    assert found.columns == ["doc_id", "lang", "source", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    got = Counter((r.doc_id, *r[3:8]) for r in found.collect())
    assert got == Counter((r[0], *base_figures(r[1])) for r in rows + extra)


def test_notices_are_found_where_they_are_whole(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join("".join(rng.choices("abcdefg", k=5)) for _ in range(n))
    rows, want = [], {}
    for i, (label, notice, _) in enumerate(licenses.NOTICES):
        words = notice.split()
        rows.append((i, prose(400) + " " + notice.upper() + ". " + prose(300)))
        want[i] = (label, 1.0)
        # The same words in another order are no notice.
        rows.append((100 + i, " ".join(f"{w} {prose(1)}" for w in sorted(words))))
        want[100 + i] = ("", 0.0)
    edited = licenses.NOTICES[1][1].replace("any person", "every single person").replace("without limitation", "")
    rows += [(200, f"{prose(5)} {edited}"), (201, prose(3000) + licenses.NOTICES[9][1] + " " + licenses.NOTICES[6][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.scan_licenses(docs, licenses.index_notices(docs)).collect()}
    assert {i: (found[i].labels, found[i].score) for i in want} == want
    assert found[200].labels == "mit" and 0.3 < found[200].score < 1
    assert found[201].labels == "bsd,cc-by"


def test_source_divergence(docs, rows, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_POSTINGS", 40)
    counts, per_doc, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        counts[lang, source].update(terms)
        per_doc[lang].update(set(terms))
    want = []
    for lang, sources in groups.items():
        kept = [t for t, n in per_doc[lang].items() if n >= 8]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(sum(abs(own[s][t] - own[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(own[s][t] - whole[t], t) for t in kept if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, 12)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                want += [(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    found = divergence.source_divergence(docs, least_documents=8, top_terms=12)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert Counter(map(tuple, found.collect())) == Counter(want)
    assert len([r for r in want if r[2] == "term"]) > 100 and len([r for r in want if r[0] == "en"]) > 50


def test_tables_without_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert resampling.resample_to_target(empty, empty).count() == 0
    assert licenses.scan_licenses(empty, licenses.index_notices(empty)).count() == 0
    assert divergence.source_divergence(empty).count() == 0


def test_a_passage_that_most_documents_share_moves_no_rows(spark):
    """Only rows of rare passages are shuffled to the list of owners."""
    hot = [(doc, 7, 0) for doc in range(30_000)]
    rare = [(doc, 100 + doc // 2, 0) for doc in range(20_000)] + [(doc, -doc, 0) for doc in range(1, 100)]
    found = spark.createDataFrame(hot + rare, "doc_id long, hash long, place int")
    joined = passages._with_first_owner(found, Scratch(spark, "test"), "owners")
    got = Counter((r.doc_id, r.hash, r.first_doc) for r in joined.collect())
    assert got == Counter([(d, 7, 0) for d, *_ in hot] + [(d, h, d // 2 * 2) for d, h, _ in rare if h > 0])
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan and "BroadcastHashJoin" in plan
