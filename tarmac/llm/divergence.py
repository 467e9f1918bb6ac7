"""How much the sources of one language differ in their words, and by which words.

Every source gives every kept term a smoothed share, so a term that it never
uses has a small share as well, its zero baseline.  The distance between two
sources is the sum of the differences over all kept terms.

Shares are held as a term-major index: for each term, the sources that use it.
A source goes through its own terms only, and for each term scatters the
differences from the sources in the index row into an accumulator with one
place for each peer (Gustavson's row-by-row product).  No pair of postings is
ever a row.  What the accumulator leaves out, terms that one side or both
never use, follows from the zero baselines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.scratch import Scratch
from tarmac.llm.words import LETTERS, LOWER_CASE, Texts, WordHasher, blocks, frees_memory, scramble
from tarmac.operators.joins import skew_safe_join

# Documents of a language that must have a term for it to count there.
LEAST_DOCUMENTS = 30
# Terms listed for each source.
TOP_TERMS = 50
# Shares are whole numbers, in parts of SCALE; SMOOTHING is added to every count.
SCALE, SMOOTHING = 1_000_000_000, 5
# Postings that one task takes at a time.
BLOCK_POSTINGS = 1_000_000

GROUP = ["lang", "source"]


@frees_memory
def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term of each group, and one row without a term for each group."""
    hasher = WordHasher(lower=True, word_bytes=LETTERS)
    for batch in batches:
        texts = Texts(batch["text"])
        names = np.array(batch["group_key"].to_numpy(zero_copy_only=False))
        for begin, end in blocks(texts):
            own = texts[begin:end]
            data, starts, ends, firsts = hasher.spans(own)
            words = hasher.hashes(data, starts, ends)
            keys, group = np.unique(names[begin:end], return_inverse=True)
            owner = np.repeat(np.arange(end - begin), np.diff(firsts))
            # Pairs of text and word, then of group and word.
            _, at, counts = np.unique(words + scramble(owner.astype(np.uint64) + 1), return_index=True, return_counts=True)
            pairs = words[at] + scramble(group[owner[at]].astype(np.uint64) + 1)
            _, first, pair = np.unique(pairs, return_index=True, return_inverse=True)
            at = at[first]
            raw = data.tobytes().translate(LOWER_CASE)
            terms = [raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())] + [None] * len(keys)
            none = np.zeros(len(keys), np.int64)
            n = np.bincount(pair, counts, len(first)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate((keys[group[owner[at]]], keys))),
                    pa.array(terms, pa.binary()).cast(pa.string()),
                    pa.array(np.concatenate((n, none))),
                    pa.array(np.concatenate((np.bincount(pair, minlength=len(first)), none))),
                ],
                names=["group_key", "term", "n", "n_docs"],
            )


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` and ``n_docs``; every group also has one row with a null term."""
    keyed = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in GROUP], "text")
    # One key for both names; the length of the first tells where it ends.
    key = F.concat_ws(":", F.length("lang"), F.concat("lang", "source"))
    found = keyed.select(key.alias("group_key"), "text").mapInArrow(_count, "group_key string, term string, n long, n_docs long")
    size = F.substring_index("group_key", ":", 1)
    rest = F.substr("group_key", F.length(size) + 2)
    length = size.cast("int")
    lang, source = F.substr(rest, F.lit(1), length), F.substr(rest, length + 1)
    totals = found.groupBy("group_key", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    return totals.select(lang.alias("lang"), source.alias("source"), "term", "n", "n_docs")


def _share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a count among ``terms`` kept terms, exact for any counts; null if no term is kept."""
    whole = lambda x: x.cast("decimal(20,0)")
    parts = F.lit(SCALE).cast("decimal(10,0)") * whole(n + SMOOTHING)
    return F.when(terms > 0, 1 + F.call_function("div", parts, whole(total + SMOOTHING * terms)))


def _accumulate(key, postings, peers):
    """Pandas function: what a block of terms adds to the distance of every two sources of a language."""
    import pandas as pd

    names, base = peers["source"].to_numpy(), peers["base"].to_numpy()
    order = np.argsort(names)
    names, base = names[order], base[order]
    row = np.searchsorted(names, postings["source"].to_numpy())
    term = np.unique(postings["term_key"], return_inverse=True)[1]
    share = postings["share"].to_numpy()
    by_term = np.argsort(term, kind="stable")
    peer, peer_share = row[by_term], share[by_term]
    index = np.searchsorted(term[by_term], np.arange(len(term) + 1))
    by_row = np.argsort(row, kind="stable")
    rows = np.searchsorted(row[by_row], np.arange(len(names) + 1))
    all_terms = peers["n_terms"].iloc[0] if key[1] == 0 else 0
    out = []
    for a in range(len(names)):
        mine = by_row[rows[a] : rows[a + 1]]
        apart = np.abs(base - base[a])
        # Its terms against peers that never use them, instead of two zero baselines.
        own = np.sort(share[mine])
        sums = np.concatenate(([0], np.cumsum(own)))
        below = np.searchsorted(own, base)
        row_sum = sums[-1] - 2 * sums[below] + base * (2 * below - len(own)) - len(own) * apart
        row_sum[a + 1 :] += all_terms * apart[a + 1 :]
        # Terms that a peer uses too, from the term-major index.
        lo, counts = index[term[mine]], index[term[mine] + 1] - index[term[mine]]
        at = np.repeat(lo - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        b, mine_share = peer[at], np.repeat(share[mine], counts)
        gain = (b > a) * (np.abs(mine_share - peer_share[at]) + apart[b]) - np.abs(mine_share - base[b])
        # Sums of whole numbers below 2^53 are exact in doubles.
        row_sum = row_sum + np.bincount(b, gain, len(names)).astype(np.int64)
        others = np.flatnonzero(np.arange(len(names)) != a)
        out.append(pd.DataFrame({"lo": names[np.minimum(a, others)], "hi": names[np.maximum(a, others)], "value": row_sum[others]}))
    found = pd.concat(out)
    found.insert(0, "lang", key[0])
    return found


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with ``rank``: greatest ``value`` of the group first, ties in the order of ``item``."""
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), F.asc("item"))
    return rows.withColumn("rank", F.row_number().over(order))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    A term counts in a language if at least ``least_documents`` of its
    documents have it.  Rows with ``part`` ``pair`` give the distance to every
    other source of the language.  Rows with ``part`` ``term`` give the up to
    ``top_terms`` terms that a source uses more than its language does, by the
    difference of their shares.

    Null languages, sources and texts count as empty.  Repeated rows count
    each time.  Without a kept term all distances are 0, and an empty table
    gives an empty result.  Only ``lang``, ``source`` and ``text`` are read,
    texts whole; memory follows the longest one.  The result has a row for
    every two sources of a language, so its size is the square of their number.
    """
    scratch = Scratch(docs.sparkSession, "divergence")
    counts = scratch.store(term_counts(docs), "counts")
    terms = counts.filter("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("n_docs").alias("n_docs"))
    kept = terms.filter(F.col("n_docs") >= least_documents).drop("n_docs")
    used = scratch.store(counts.drop("n_docs").join(kept, ["lang", "term"]), "used")

    totals = used.groupBy(*GROUP).agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("own_terms"))
    in_language = Window.partitionBy("lang")
    found = counts.filter("term is null").select(*GROUP).join(totals, GROUP, "left").fillna(0)
    n_terms = used.select("lang", "term").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"))
    groups = (
        found.withColumn("lang_total", F.sum("total").over(in_language))
        .withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.sum("own_terms").over(in_language) / BLOCK_POSTINGS)))
        .join(n_terms, "lang", "left")
        .fillna(0, ["n_terms"])
    )
    groups = scratch.store(groups, "groups")

    own_group = groups.withColumnsRenamed({name: f"_{name}" for name in GROUP})
    shares = skew_safe_join(used, own_group, [(name, f"_{name}") for name in GROUP], how="inner").select(
        *GROUP,
        "term",
        "blocks",
        _share(F.col("n"), F.col("total"), F.col("n_terms")).alias("share"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms")).alias("lang_share"),
    )
    above = shares.select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    top = _ranked(above.filter("value > 0")).filter(F.col("rank") <= top_terms)

    term_key = F.xxhash64("term")
    postings = shares.select(*GROUP, term_key.alias("term_key"), "share", F.pmod(term_key, "blocks").alias("block"))
    base = F.coalesce(_share(F.lit(0), F.col("total"), F.col("n_terms")), F.lit(0))
    peers = groups.select(*GROUP, "n_terms", base.alias("base"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    parts = (
        postings.groupBy("lang", "block")
        .cogroup(peers.groupBy("lang", "block"))
        .applyInPandas(_accumulate, "lang string, lo string, hi string, value long")
    )
    distances = parts.groupBy("lang", "lo", "hi").agg(F.sum("value").alias("value"))
    ways = F.explode(F.array(*[F.struct(F.col(a).alias("source"), F.col(b).alias("item")) for a, b in (("lo", "hi"), ("hi", "lo"))]))
    pairs = _ranked(distances.select("lang", "value", ways.alias("way")).select("lang", "way.source", F.lit("pair").alias("part"), "way.item", "value"))
    return pairs.unionByName(top)
