"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct five-word shingles.  Per set we keep 128
minima; groups of four form band keys, and only the low four bits of each
minimum stay in a packed signature.  Documents that share a band are
candidates; counting equal bits, corrected for chance collisions, discards
unlikely pairs, and the full sets confirm the rest.

Candidates of a band are never paired with each other outright.  Each band
picks one member as pivot and compares the others with it, which is linear in
the band's size and joins a large group of copies at once.  Pivots change from
round to round, and members already connected are not compared again.  When
pivots hardly connect anything more, all remaining pairs are compared, those
of large bands in blocks that carry signatures and full sets, so that no link
between documents that share a band is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.other_columns import restored, set_aside
from tarmac.llm.scratch import Scratch
from tarmac.llm.words import Texts, WordHasher, blocks, frees_memory, scramble, text_key
from tarmac.operators.graph import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.75
BANDS, BAND_ROWS = 32, 4
MINIMA = BANDS * BAND_ROWS
KEPT_BITS = 4
# Deviations by which an estimate may fall short of the threshold and still be confirmed on the full sets.
SLACK = 5.0
# Members up to which a band's remaining pairs are joined; larger bands are compared in blocks of about BLOCK members,
# fewer if these have more than BLOCK_SHINGLES shingles.
SMALL_BAND, BLOCK, BLOCK_SHINGLES = 16, 1000, 2_000_000


# Together these tell rows apart by id and text; unlike the id itself they are never null.
ROW_KEY = ["text_key", "row_key"]
# So many open pairs per distinct set are compared at once; more are first reduced by further pivots,
# as long as each round leaves at most this share of them.
PAIRS_PER_SET, LEAST_PROGRESS = 500, 0.9


def _with_row_key(docs: DataFrame) -> DataFrame:
    keyed = docs.withColumn("text_key", text_key(F.col("text")))
    return keyed.withColumn("row_key", F.xxhash64("doc_id", "text_key"))


def shingle_sets(hasher: WordHasher, texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    words, _, firsts = hasher.words(texts)
    for begin, end in zip(firsts[:-1], firsts[1:]):
        own = words[begin:end]
        yield np.unique(hasher.windows(own, min(size, len(own)))) if len(own) else own


def _minima(shingles: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Smallest value of every hash function over the set, in pieces that fit the cache."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(MINIMA, 2**32 - 1, np.uint32)
    for i in range(0, len(short), 1024):
        out = np.minimum(out, (factors[:, None] * short[i : i + 1024] + offsets[:, None]).min(axis=1))
    return out


def _sign(size: int):
    """Arrow function from texts to set sizes, set fingerprints, band keys and packed low bits."""

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=True)
        draws = scramble(np.arange(1, 2 * MINIMA + 1, dtype=np.uint64)).astype(np.uint32)
        factors, offsets = draws[:MINIMA] | np.uint32(1), draws[MINIMA:]
        numbers = np.arange(1, BANDS + 1, dtype=np.uint64)
        for batch in batches:
            texts = Texts(batch["text"])
            sizes = np.zeros(len(texts), np.int64)
            prints = np.zeros(len(texts), np.uint64)
            minima = np.zeros((len(texts), MINIMA), np.uint32)
            i = 0
            for begin, end in blocks(texts):
                for shingles in shingle_sets(hasher, texts[begin:end], size):
                    sizes[i] = len(shingles)
                    if len(shingles):
                        prints[i] = scramble(shingles + np.uint64(sizes[i])).sum(dtype=np.uint64)
                        minima[i] = _minima(shingles, factors, offsets)
                    i += 1
            keys = np.repeat(numbers[None, :], len(texts), axis=0)
            for row in range(BAND_ROWS):
                keys = scramble(keys * np.uint64(0x9E3779B97F4A7C15) + minima[:, row::BAND_ROWS])
            planes = (minima[:, None, :] >> np.arange(KEPT_BITS, dtype=np.uint32)[None, :, None]) & np.uint32(1)
            packed = np.packbits(planes.astype(np.uint8), axis=2).reshape(len(texts), -1).view(np.int64)
            as_lists = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(
                pa.list_(pa.int64())
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    batch["text_key"],
                    pa.array(sizes),
                    pa.array(prints.view(np.int64)),
                    as_lists(keys.view(np.int64)),
                    as_lists(packed),
                ],
                names=["doc_id", "text_key", "n_shingles", "node", "bands", "signature"],
            )

    return run


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity from two packed signatures, corrected for low bits that agree by chance."""
    per_plane = MINIMA // 64
    differing = [
        F.bit_count(
            reduce(
                lambda x, y: x.bitwiseOR(y),
                [a[p * per_plane + w].bitwiseXOR(b[p * per_plane + w]) for p in range(KEPT_BITS)],
            )
        )
        for w in range(per_plane)
    ]
    agree = 1 - reduce(lambda x, y: x + y, differing) / F.lit(float(MINIMA))
    chance = 2.0**-KEPT_BITS
    return (agree - chance) / (1 - chance)


def _least_estimate(similarity: float) -> float:
    chance = 2.0**-KEPT_BITS
    agree = similarity + (1 - similarity) * chance
    return similarity - SLACK * (agree * (1 - agree) / MINIMA) ** 0.5 / (1 - chance)


def _confirm(size: int, similarity: float):
    """Arrow function keeping the pairs whose full shingle sets are similar enough."""

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=True)
        last, pivot = None, None
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i, (b_node, text, other) in enumerate(
                zip(batch["b"].to_pylist(), Texts(batch["text"]), batch["other_text"])
            ):
                if b_node != last:
                    last, pivot = b_node, next(shingle_sets(hasher, [(other.as_py() or "").encode()], size))
                own = next(shingle_sets(hasher, [text], size))
                shared = len(np.intersect1d(own, pivot, assume_unique=True))
                keep[i] = shared >= similarity * (len(own) + len(pivot) - shared) - 1e-9
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def _as_sets(size: int):
    """Arrow function from texts to their full shingle sets."""

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=True)
        for batch in batches:
            texts = Texts(batch["text"])
            for begin, end in blocks(texts):
                sets = [x.view(np.int64) for x in shingle_sets(hasher, texts[begin:end], size)]
                column = pa.array(sets, pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch["node"][begin:end], column], names=["node", "shingles"])

    return run


def _link_blocks(least: float, similarity: float):
    """Pandas function linking the components that meet between two blocks of one band (or within one).

    Signatures discard unlikely pairs and full sets decide on the rest.  Each
    pair is compared in the first band it shares, and not at all once its sides
    are connected, so there are fewer links than rows.
    """
    chance = 2.0**-KEPT_BITS
    most_differing = MINIMA * (1 - least) * (1 - chance)

    def run(rows):
        import pandas as pd

        nodes, part, i, j = (rows[c].to_numpy() for c in ("node", "part", "i", "j"))
        labels = np.unique(rows["component"], return_inverse=True)[1]
        signs = np.stack(rows["signature"].to_list()).view(np.uint64).reshape(len(rows), KEPT_BITS, -1)
        bands, band = np.stack(rows["bands"].to_list()), rows["band"].iloc[0]
        sizes = rows["shingles"].map(len).to_numpy()
        values, numbers = np.unique(np.concatenate(rows["shingles"].to_list()), return_inverse=True)
        sets = np.split(numbers, np.cumsum(sizes)[:-1])
        in_own = np.zeros(len(values), bool)
        found = []
        for at in np.flatnonzero(part == i[0]):
            other = np.flatnonzero((part == j[0]) & (labels != labels[at]))
            if i[0] == j[0]:
                other = other[other > at]
            differing = np.bitwise_count(np.bitwise_or.reduce(signs[other] ^ signs[at], axis=1)).sum(axis=1)
            other = other[differing <= most_differing]
            other = other[bands[other, (bands[other] == bands[at]).argmax(axis=1)] == band]
            if not len(other):
                continue
            in_own[sets[at]] = True
            starts = np.cumsum(sizes[other]) - sizes[other]
            shared = np.add.reduceat(in_own[np.concatenate([sets[o] for o in other])], starts, dtype=np.int64)
            in_own[sets[at]] = False
            linked = other[shared >= similarity * (sizes[other] + sizes[at] - shared) - 1e-9]
            met, one_of_each = np.unique(labels[linked], return_index=True)
            found += [(nodes[at], nodes[o]) for o in linked[one_of_each]]
            labels[np.isin(labels, met)] = labels[at]
        return pd.DataFrame(found, columns=["a", "b"]).astype("int64")

    return run


class _Links:
    """Confirmed links between shingle sets, found over several rounds."""

    def __init__(self, docs: DataFrame, signed: DataFrame, scratch: Scratch, size: int, similarity: float):
        self.docs, self.scratch, self.size, self.similarity = docs, scratch, size, similarity
        # One document stands for all with the same set.
        self.nodes = scratch.store(
            signed.filter("n_shingles > 0")
            .groupBy("node")
            .agg(F.min(F.struct(*ROW_KEY, "n_shingles", "signature", "bands")).alias("r"), F.min("doc_id").alias("doc"))
            .select("node", "doc", "r.*"),
            "nodes",
        )
        self.found: list[DataFrame] = []
        self.labels = self.nodes.select("node", F.col("node").alias("component"))

    def members(self) -> DataFrame:
        """A row for each band of each set, where the band holds sets that are not yet connected."""
        rows = self.nodes.join(self.labels, "node").select("node", "component", F.explode("bands").alias("band"))
        mixed = rows.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
        return rows.join(mixed.filter("lo < hi").select("band"), "band", "left_semi")

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        """Those of ``pairs`` (``a``, ``b``) that are similar enough, by estimate and then by full sets."""
        sides = {
            side: self.nodes.select(F.col("node").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in (*ROW_KEY, "signature")])
            for side in ("a", "b")
        }
        likely = (
            pairs.distinct()
            .join(sides["a"], "a")
            .join(sides["b"], "b")
            .filter(estimated_similarity(F.col("a_signature"), F.col("b_signature")) >= _least_estimate(self.similarity))
        )
        text = {side: self.docs.select(*[F.col(c).alias(f"{side}_{c}") for c in (*ROW_KEY, "text")]) for side in ("a", "b")}
        both = (
            likely.select("a", "b", *[f"{side}_{c}" for side in ("a", "b") for c in ROW_KEY])
            .join(text["a"], [f"a_{c}" for c in ROW_KEY])
            .join(text["b"], [f"b_{c}" for c in ROW_KEY])
            .select("a", "b", F.col("a_text").alias("text"), F.col("b_text").alias("other_text"))
        )
        return both.mapInArrow(_confirm(self.size, self.similarity), "a long, b long")

    def add(self, pairs: DataFrame, name: str) -> None:
        """Confirm ``pairs`` and keep those that are links."""
        self.found.append(self.scratch.store(self.confirmed(pairs), name))

    def relabel(self, name: str) -> None:
        """Give every set the smallest label among its own and those of the pivots it was just linked to.

        Sets with equal labels are connected, which is enough to leave their
        pairs out; ``components`` merges labels that are connected as well.
        """
        labels = self.labels
        linked = self.found[-1].join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("component").alias("c"))
        joined = labels.join(linked.withColumnRenamed("a", "node"), "node", "left")
        self.labels = self.scratch.store(joined.select("node", F.least("component", "c").alias("component")), name)

    def components(self) -> DataFrame:
        """``node`` and ``component`` for all sets, from all links found."""
        if not self.found:
            return self.labels
        links = reduce(DataFrame.unionByName, self.found)
        for side in ("a", "b"):
            links = links.join(self.labels.select(F.col("node").alias(side), F.col("component").alias(f"{side}_c")), side)
        merged = connected_components(links.select(F.col("a_c").alias("a"), F.col("b_c").alias("b")))
        merged = merged.select(F.col("node").alias("component"), F.col("component").alias("merged"))
        return self.labels.join(merged, "component", "left").select("node", F.coalesce("merged", "component").alias("component"))

    def add_remaining(self, members: DataFrame) -> None:
        """Compare all ``members`` of one band in different components, those of large bands in blocks."""
        sizes = self.nodes.select("node", "n_shingles")
        counts = members.join(sizes, "node").groupBy("band").agg(
            F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("n_shingles")
        )
        sized = members.join(counts, "band")
        small = sized.filter(F.col("n") <= SMALL_BAND)
        x, y = small.alias("x"), small.alias("y")
        joined = x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.component") < F.col("y.component")))
        self.add(joined.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")), "small_bands")

        parts = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("n_shingles") / BLOCK_SHINGLES)).cast("int")
        large = sized.filter(F.col("n") > SMALL_BAND).withColumn("parts", parts).drop("n", "n_shingles")
        texts = (
            self.nodes.join(large, "node", "left_semi")
            .select("node", *ROW_KEY)
            .join(self.docs.select(*ROW_KEY, "text"), ROW_KEY)
            .select("node", "text")
        )
        shingles = texts.mapInArrow(_as_sets(self.size), "node long, shingles array<long>").dropDuplicates(["node"])
        tasks = int(self.scratch.spark.conf.get("spark.sql.shuffle.partitions"))
        compared = (
            large.join(self.nodes.select("node", "signature", "bands"), "node")
            .join(self.scratch.store(shingles, "sets"), "node")
            .withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
            .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumns({"i": F.least("part", "with"), "j": F.greatest("part", "with")})
            .select("band", "i", "j", "part", "node", "component", "signature", "bands", "shingles")
            # Comparing costs far more than the size of the rows suggests, so adaptive execution must not merge these.
            .repartition(tasks, "band", "i", "j")
            .groupBy("band", "i", "j")
            .applyInPandas(_link_blocks(_least_estimate(self.similarity), self.similarity), "a long, b long")
        )
        self.found.append(self.scratch.store(compared, "large_bands"))

    def find(self) -> DataFrame:
        """Look for links until none can be missing, and return ``components``."""
        comparable = PAIRS_PER_SET * self.nodes.count()
        turn = 0
        while True:
            members = self.scratch.store(self.members(), f"members_{turn}")
            # Pairs of a band in different components: all its pairs less those within a component.
            parts = members.groupBy("band", "component").agg(F.count(F.lit(1)).cast("double").alias("n"))
            pairs = (F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2
            left = parts.groupBy("band").agg(pairs.alias("pairs")).agg(F.sum("pairs")).first()[0]
            if not left:
                return self.components()
            if turn and (left <= comparable or left > LEAST_PROGRESS * before):
                self.add_remaining(members)
                return self.components()
            # The order is the same in all bands, so that most of a document's bands name the same few pivots.
            order = F.xxhash64("node", F.lit(turn)) if turn else F.col("node")
            pivots = members.groupBy("band").agg(F.min(F.struct(order.alias("o"), "node", "component")).alias("p"))
            open_pairs = members.join(pivots, "band").filter("component <> p.component")
            self.add(open_pairs.select(F.col("node").alias("a"), F.col("p.node").alias("b")), f"round_{turn}")
            self.relabel(f"labels_{turn}")
            self.scratch.drop(f"members_{turn}")
            turn, before = turn + 1, left


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Documents are linked when their shingle sets have a Jaccard similarity of
    at least ``similarity``; ``component_id`` is the smallest ``doc_id``
    reachable over links, the row's own included.  Letters A to Z count as
    lower case.

    A text with fewer words than a shingle is one shingle; without words, or
    null, it has none and links with nothing.  Repeated rows are all returned.
    A row without ``doc_id`` takes part, and its component is null if nothing
    else is in it.  A pair exactly at the threshold is missed with a probability of
    about 6 in a million: it may share no band, or look too dissimilar by its
    signatures.  64-bit hashes stand for shingles.
    """
    scratch = Scratch(docs.sparkSession, "near_duplicates")
    keyed = _with_row_key(docs.select("doc_id", "text"))
    signed = scratch.store(
        keyed.drop("row_key").mapInArrow(
            _sign(shingle_words),
            "doc_id long, text_key long, n_shingles long, node long, bands array<long>, signature array<long>",
        ).withColumn("row_key", F.xxhash64("doc_id", "text_key")),
        "signatures",
    )
    links = _Links(keyed, signed, scratch, shingle_words, similarity)
    labels = links.find()
    members = links.nodes.select("node", "doc").join(labels, "node")
    smallest = members.groupBy("component").agg(F.min("doc").alias("component_id"))
    by_node = members.join(smallest, "component").select("node", "component_id")
    return (
        signed.select("doc_id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
        .join(by_node, "node", "left")
        .select(
            "doc_id",
            "text_key",
            "n_shingles",
            F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        )
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without all but one of each group of near-duplicates, columns unchanged.

    The row with the smallest ``doc_id`` stays; of identical rows one stays.
    """
    kept = near_duplicates(docs, **options).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    rows = (
        _with_row_key(set_aside(docs, "doc_id", "text"))
        .join(kept.select("text_key", F.xxhash64("doc_id", "text_key").alias("row_key")), ROW_KEY, "left_semi")
        .dropDuplicates(ROW_KEY)
    )
    return restored(rows, docs.columns, "doc_id", "text")
