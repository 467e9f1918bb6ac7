"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a token budget.  Within a source, documents are ordered by
Efraimidis-Spirakis keys: exponential draws divided by a quality weight, so
better documents tend to come first.  Budgets beyond a source's size take
complete epochs first; what is left is filled in key order until the prefix
sum of sizes reaches it.  Because the order decides alone, one boundary key per
source is all that the selection needs: it is found from sums over key ranges
and a look into the single range where the budget ends, and then applied to
the documents without moving them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.other_columns import restored, set_aside
from tarmac.llm.scratch import Scratch
from tarmac.llm.words import text_key, word_array
from tarmac.operators.joins import skew_safe_join

SOURCE_WEIGHTS = (5, 2, 1)
TOTAL_SHARE, MAX_EPOCHS = 1.5, 2.0
KEY_RANGES = 1 << 14
SYMBOLS = "#*$%&|<>!"


def quality_weight(text: Column) -> Column:
    """Between 0.5 and 1: documents with many symbols get less."""
    text = F.coalesce(text, F.lit(""))
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    return 1 - F.least(F.lit(0.5), 5 * symbols / F.greatest(F.length(text), F.lit(1)))


def measured(docs: DataFrame, seed: int = 0, quality: Column | None = None) -> DataFrame:
    """``docs`` with ``size`` in words and ``sampling_key``, equal for equal rows and in every run.

    ``quality`` is a positive weight by which better documents tend to come
    first, such as a model's score; without one, or where it is null, symbols
    in the text decide.  Columns of ``docs`` named like the new ones are replaced.
    """
    by_symbols = quality_weight(F.col("text"))
    quality = by_symbols if quality is None else F.greatest(F.coalesce(quality, by_symbols), F.lit(1e-6))
    draw = F.xxhash64("doc_id", text_key(F.col("text")), F.lit(seed)).cast("double")
    uniform = draw / F.lit(2.0**64) + 0.5
    return docs.withColumns(
        {
            "size": F.size(word_array(F.col("text"))).cast("long"),
            "sampling_key": -F.log(F.greatest(uniform, F.lit(2.0**-64))) / quality,
        }
    )


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code-point order, null last, take turns at ``weights``.  The
    targets add up to ``total_share`` of all words; no source gives more than
    ``max_epochs`` times its size, and what it cannot give goes to the others
    by weight.  So every source gets the smaller of its limit and its weight
    times one common level, which is the highest level that any number of
    sources at their limits would leave to the rest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    capped = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * max_epochs)
    earlier = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    every = Window.partitionBy()
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0.0))
    level = (F.sum("source_size").over(every) * total_share - before("most")) / (F.sum("weight").over(every) - before("weight"))
    return capped.withColumn("level", level).select(
        "source",
        "source_size",
        F.greatest(F.lit(0.0), F.least("most", F.col("weight") * F.max("level").over(every))).alias("target"),
    )


def plan_mix(
    rows: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """One row per source of ``measured`` rows: its size, target, full epochs, boundary key and words taken there."""
    scratch = Scratch(rows.sparkSession, "mixing")
    key_range = F.floor((1 - F.exp(-F.col("sampling_key"))) * KEY_RANGES)
    ranged = rows.select("source", "size", "sampling_key", key_range.alias("range"))
    sums = scratch.store(ranged.groupBy("source", "range").agg(F.sum("size").alias("size")), "range_sums")
    sizes = sums.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, total_share, max_epochs)
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    targets = targets.withColumn("epochs", epochs).withColumn(
        "rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")
    )
    targets = scratch.store(targets, "targets")
    renamed = targets.select(F.col("source").alias("_source"), "rest")
    same = F.col("source").eqNullSafe(F.col("_source"))

    def crossing(table: DataFrame, order: str, start: Column) -> DataFrame:
        """Where the prefix sum of ``size`` along ``order`` reaches the rest of the budget."""
        along = Window.partitionBy("source").orderBy(order)
        summed = table.withColumn("before", start + F.sum("size").over(along) - F.col("size"))
        return summed.filter((F.col("before") < F.col("rest")) & (F.col("before") + F.col("size") >= F.col("rest")))

    last_range = crossing(sums.join(renamed, same).drop("_source"), "range", F.lit(0)).select(
        F.col("source").alias("_source"), F.col("range").alias("_range"), F.col("before").alias("start"), "rest"
    )
    on = [("source", "_source"), ("range", "_range")]
    inside = skew_safe_join(ranged, last_range, on, "inner", salt_from=["sampling_key"], null_safe=True)
    by_key = inside.groupBy("source", "sampling_key", "start", "rest").agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("ties")
    )
    boundary = crossing(by_key, "sampling_key", F.col("start")).select(
        F.col("source").alias("_source"),
        F.col("sampling_key").alias("boundary"),
        F.floor((F.col("rest") - F.col("before")) / F.col("ties")).alias("cut"),
    )
    return scratch.store(targets.join(boundary, same, "left").drop("_source", "rest"), "plan")


def mix_sources(rows: DataFrame, plan: DataFrame, whole_documents: bool = False) -> DataFrame:
    """``rows`` (as ``measured``) with ``source_size``, ``target`` and ``taken``, the words that the mix takes.

    The document at a source's boundary gives just the words that are missing;
    with ``whole_documents`` it is taken in full if at least half of it is
    needed, else not at all.  Identical rows at the boundary share alike.

    Null and empty texts have size 0 and nothing is taken from them; null is a
    source of its own.  All columns of ``rows`` stay.
    """
    columns = [c for c in rows.columns if c not in ("source_size", "target", "taken")]
    last = F.when(F.col("cut") * 2 >= F.col("size"), F.col("size")).otherwise(0) if whole_documents else F.col("cut")
    taken = F.col("epochs") * F.col("size") + F.when(F.col("sampling_key") < F.col("boundary"), F.col("size")).when(
        F.col("sampling_key") == F.col("boundary"), last
    ).otherwise(0)
    right = plan.withColumnRenamed("source", "_source")
    joined = skew_safe_join(rows.select(*columns), right, [("source", "_source")], "left", null_safe=True)
    return joined.select(*columns, "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, quality: Column | None = None, **options) -> DataFrame:
    """The mix itself: whole documents of ``docs``, each as often as it is taken, columns unchanged.

    ``quality`` is computed from the columns ``doc_id``, ``source`` and ``text``.
    An empty table gives an empty mix, and a document without words is never taken.
    """
    used = ("doc_id", "source", "text")
    rows = measured(set_aside(docs, *used), quality=quality)
    taken = mix_sources(rows, plan_mix(rows, **options), whole_documents=True)
    copies = (F.col("taken") / F.col("size")).cast("int")
    repeated = taken.filter("taken > 0").withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies)))
    return restored(repeated, docs.columns, *used)
