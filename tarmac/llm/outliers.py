"""Quality rules: fixed limits, then robust multivariate outliers.

A few statistics describe every text.  Fixed limits reject what is too short
or repeats itself.  The rest is compared with its group, the documents of the
same language and source.  Every group has a location of its own.  Its scatter
comes from a minimum-covariance-determinant estimate: the half of its documents
that lies closest is used to estimate again until that half settles, so that up
to nearly half of a group may be junk of one kind.  This starts from medians and
from either side of each median; after two steps the two starts with the
smallest determinants go on, and the smallest one at the end counts.
The fewer documents a group has, the more its estimate leans on the scatter of
its language, estimated in the same way from how all documents of the language
differ from the medians of their groups.  Documents whose Mahalanobis distance from their group is
extreme are rejected.  Everything is an aggregate or a column expression;
groups are only ever combined map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.scratch import Scratch
from tarmac.llm.words import SPACES, computed_once, word_array
from tarmac.operators.joins import fits_broadcast, skew_safe_join

SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Share of each group that its estimate rests on, and the fall of the determinant's logarithm that calls for another step.
CORE_SHARE, LEAST_FALL = 0.5, 0.001
# Every start is refined this often; then this many of a group's starts go on until they settle.
FIRST_STEPS, BEST_STARTS = 2, 2
# The language's scatter counts like this many documents of a group.
LANGUAGE_DOCUMENTS = 40
# Deviations below these count as these, so that statistics that hardly vary do not reject slight changes.
LEAST_DEVIATION = {"x_length": 0.5, "x_word": 0.1, "x_symbols": 0.5, "x_lines": 0.5}
# Median of the squared distance of normal data in four dimensions, and the squared distance that rejects.
MEDIAN_DISTANCE, MAX_DISTANCE = 3.357, 40.0


def repeated_words(words: Column, length: int = REPEAT_WORDS) -> Column:
    """Words of an array that lie in a window of ``length`` words found at least twice in it."""
    places = F.sequence(F.lit(1), F.greatest(F.size(words) - (length - 1), F.lit(1)))
    windows = computed_once(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda hashes: F.transform(places, lambda i: F.xxhash64(F.slice(hashes, i, length))),
    )

    def twice(placed: Column) -> Column:
        same = lambda k, other: F.coalesce(F.get(placed, k)["h"] == F.get(placed, other)["h"], F.lit(False))
        marked = F.transform(placed, lambda x, k: F.when(same(k, k - 1) | same(k, k + 1), x["i"]))
        return F.sort_array(F.array_compact(marked))

    def covered(acc: Column, i: Column) -> Column:
        new = F.least(F.lit(length), i + length - acc["end"])
        return F.struct((acc["n"] + new).alias("n"), (i + length).alias("end"))

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        total = F.aggregate(computed_once(placed, twice), start, covered, lambda acc: acc["n"])
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(total)

    return F.when(F.size(words) > length, computed_once(windows, count)).otherwise(0)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts that the rules look at, for every row."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(" " + SPACES))) > 0)
    repeated_lines = computed_once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return docs.select("doc_id", "lang", "source", text.alias("text"), word_array(text).alias("words")).select(
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", " " + SPACES, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        repeated_lines.cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _transformed() -> dict[str, Column]:
    """Statistics on scales where ordinary documents spread evenly."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "x_length": F.log1p("n_words"),
        "x_word": F.log(F.greatest(F.col("word_chars") / words, F.lit(0.1))),
        "x_symbols": F.log1p(100 * F.col("n_symbols") / words),
        "x_lines": F.log1p(100 * F.col("n_dup_lines") / words),
    }


class _Groups:
    """Estimates per group, refined step by step over a stored table of differences from medians."""

    def __init__(self, rows: DataFrame, scratch: Scratch, names: list[str]):
        self.rows, self.scratch, self.names = rows, scratch, names
        self.small = None

    def attach(self, estimates: DataFrame, how: str = "left") -> DataFrame:
        """Put each group's estimates on its rows; a group may hold most of them."""
        if self.small is None:
            self.small = fits_broadcast(estimates)
        right = estimates.withColumnRenamed("group", "_group")
        return skew_safe_join(self.rows, right, [("group", "_group")], how, small_fits=self.small).drop("_group")

    def moments(self, rows: DataFrame, *others: Column) -> DataFrame:
        return rows.groupBy("group", "start").agg(
            *[F.avg(x).alias(f"m_{x}") for x in self.names],
            *[F.covar_pop(x, y).alias(f"c_{x}_{y}") for i, x in enumerate(self.names) for y in self.names[: i + 1]],
            *others,
        )

    def starts(self) -> DataFrame:
        """First locations and scatters: the medians, which are zero, with deviations from them, and the rows on either side of each."""
        spread = self.rows.groupBy("group").agg(*[(1.4826 * F.percentile_approx(F.abs(x), 0.5)).alias(f"s_{x}") for x in self.names])
        medians = spread.select(
            "group",
            F.lit(0).alias("start"),
            *[F.lit(0.0).alias(f"m_{x}") for x in self.names],
            *[
                (F.pow(f"s_{x}", F.lit(2)) if x == y else F.lit(0.0)).alias(f"c_{x}_{y}")
                for i, x in enumerate(self.names)
                for y in self.names[: i + 1]
            ],
        )
        sides = [side for x in self.names for side in (F.col(x) <= 0, F.col(x) >= 0)]
        start = F.explode(F.array(*[F.when(side, F.lit(i)) for i, side in enumerate(sides, 1)])).alias("start")
        halves = self.moments(self.rows.select("*", start).filter("start is not null"))
        return self.scratch.store(self.factored(medians.unionByName(halves)).withColumn("det", F.lit(float("inf"))), "starts")

    def factored(self, moments: DataFrame) -> DataFrame:
        """Replace covariances by their Cholesky factors, with the least deviations added; ``det`` is the determinant's logarithm."""
        out = moments
        for i, x in enumerate(self.names):
            for j, y in enumerate(self.names[: i + 1]):
                inner = [F.col(f"l_{x}_{k}") * F.col(f"l_{y}_{k}") for k in self.names[:j]]
                rest = reduce(lambda a, b: a - b, inner, F.coalesce(f"c_{x}_{y}", F.lit(0.0)))
                if x == y:
                    factor = F.sqrt(F.greatest(rest, F.lit(0.0)) + LEAST_DEVIATION[x] ** 2)
                else:
                    factor = rest / F.col(f"l_{y}_{y}")
                out = out.withColumn(f"l_{x}_{y}", factor)
        det = reduce(lambda a, b: a + b, [2 * F.log(f"l_{x}_{x}") for x in self.names])
        return out.select(*[c for c in out.columns if not c.startswith("c_")], det.alias("det"))

    def distance(self) -> Column:
        """Squared Mahalanobis distance by forward substitution."""
        solved: list[Column] = []
        for i, x in enumerate(self.names):
            rest = F.col(x) - F.col(f"m_{x}")
            for y, done in zip(self.names[:i], solved):
                rest = rest - F.col(f"l_{x}_{y}") * done
            solved.append(rest / F.col(f"l_{x}_{x}"))
        return reduce(lambda a, b: a + b, [s * s for s in solved])

    def refine(self, estimates: DataFrame, name: str) -> DataFrame:
        """Estimate again from the closest ``CORE_SHARE`` of each group; ``before`` is the former ``det``."""
        near = self.attach(estimates, "inner").withColumn("d", self.distance())
        limits = near.groupBy("group", "start").agg(F.percentile_approx("d", CORE_SHARE).alias("limit"))
        core = self.attach(estimates.join(F.broadcast(limits) if self.small else limits, ["group", "start"]), "inner")
        core = core.filter(self.distance() <= F.col("limit"))
        return self.scratch.store(self.factored(self.moments(core, F.first("det").alias("before"))), name)

    def promising(self, refined: DataFrame) -> DataFrame:
        """The ``BEST_STARTS`` estimates of each group with the smallest determinants."""
        rank = F.row_number().over(Window.partitionBy("group").orderBy("det", "start"))
        return refined.withColumn("rank", rank).filter(F.col("rank") <= BEST_STARTS).drop("rank")

    def settled(self) -> DataFrame:
        """For each group the estimate with the smallest determinant, after refining its best starts until theirs stop falling.

        The least deviations keep determinants from falling for ever.
        """
        refined = self.starts()
        for step in range(FIRST_STEPS):
            refined = self.refine(refined.drop("before"), f"first_{step}")
        falling = self.scratch.store(self.promising(refined).drop("before"), "promising")
        found = [falling]
        while not falling.isEmpty():
            refined = self.refine(falling, f"refined_{len(found)}")
            found.append(refined.drop("before"))
            falling = refined.filter(F.col("before") - F.col("det") > LEAST_FALL).drop("before")
        estimate = F.struct(*[c for c in found[0].columns if c.startswith(("m_", "l_"))])
        best = reduce(DataFrame.unionByName, found).groupBy("group").agg(F.min_by(estimate, F.struct("det", "start")).alias("best"))
        return self.scratch.store(best.select("group", "best.*"), "settled")


def _median(x: str) -> Column:
    """Halfway between the two middle values, so that neither of two documents is the usual one."""
    return (F.percentile_approx(x, 0.5) - F.percentile_approx(-F.col(x), 0.5)) / 2


def _blended(estimates: DataFrame, named: DataFrame) -> DataFrame:
    """Estimates of each group, mixed with those of its language; a mean of Cholesky factors is one as well."""
    language = estimates.select(F.col("group").alias("language"), *[F.col(c).alias(f"of_{c}") for c in estimates.columns if c != "group"])
    both = named.select(F.col("own").alias("group"), "language", "own_part").join(estimates, "group").join(language, "language")
    part = F.col("own_part")
    return both.select(
        "group",
        *[(part * F.col(c)).alias(c) for c in estimates.columns if c.startswith("m_")],
        *[(part * F.col(c) + (1 - part) * F.col(f"of_{c}")).alias(c) for c in estimates.columns if c.startswith("l_")],
    )


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``: its statistics, ``base_failed``, ``distance`` and ``kept``.

    A document fails the fixed limits with fewer than ``MIN_WORDS`` words, or
    with more than ``MAX_REPEATED_PERCENT`` percent of its words in repeated
    windows.  Of the others, those at a squared robust distance of more than
    ``MAX_DISTANCE`` from their language and source are not kept; the distance
    is scaled so that the group's median is that of normal data.

    Each language and source is judged around its own location.  Its estimate
    is blended with its medians and the scatter of the whole language, which
    count like ``LANGUAGE_DOCUMENTS`` documents.

    Null and empty texts have no words and fail.  Null languages and sources
    are groups like any other.  Repeated rows each count.
    """
    scratch, names = Scratch(docs.sparkSession, "quality_rules"), list(LEAST_DEVIATION)
    counted = scratch.store(text_statistics(docs).withColumn("base_failed", _base_failed()), "statistics")
    judged = counted.filter(~F.col("base_failed")).withColumns(_transformed())
    medians = judged.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *[_median(x).alias(f"m_{x}") for x in names])
    language = [F.isnull("lang"), F.col("lang")]
    named = medians.select(
        F.col("lang").alias("_lang"),
        F.col("source").alias("_source"),
        F.xxhash64(*language, F.isnull("source"), "source").alias("own"),
        F.xxhash64(*language, F.lit("all sources")).alias("language"),
        (F.col("n") / (F.col("n") + LANGUAGE_DOCUMENTS)).alias("own_part"),
        *[f"m_{x}" for x in names],
    )
    named = scratch.store(named, "groups")
    small = fits_broadcast(named)
    on = [("lang", "_lang"), ("source", "_source")]
    rows = skew_safe_join(counted.withColumns(_transformed()), named, on, "left", null_safe=True, small_fits=small)
    rows = rows.withColumns({x: F.col(x) - F.col(f"m_{x}") for x in names}).select(
        *counted.columns, *names, "own", "language", F.col("own").alias("group")
    )
    rows = scratch.store(rows, "vectors")
    used = F.explode(F.array("language", "own")).alias("group")
    groups = _Groups(rows.filter(~F.col("base_failed")).select(*names, used), scratch, names)
    estimates = groups.settled()
    groups.rows = rows
    placed = groups.attach(_blended(estimates, named))
    placed = scratch.store(placed.select(*counted.columns, "own", groups.distance().alias("d")), "distances")
    middles = placed.filter(~F.col("base_failed")).groupBy(F.col("own").alias("_own")).agg(F.percentile_approx("d", 0.5).alias("middle"))
    final = skew_safe_join(placed, scratch.store(middles, "middles"), [("own", "_own")], "left", small_fits=small)
    distance = F.col("d") * MEDIAN_DISTANCE / F.greatest("middle", F.lit(MEDIAN_DISTANCE))
    return final.select(
        *counted.columns,
        F.when(~F.col("base_failed"), distance).alias("distance"),
        (~F.col("base_failed") & F.coalesce(distance <= MAX_DISTANCE, F.lit(True))).alias("kept"),
    )
