"""Allowing and blocking URLs by rules, and by gradient-boosted trees where no rule fits.

A rule names a host and the start of a path; it fits the host and its
subdomains, and the longest fitting rule decides.  For the other URLs, trees
judge lexical features: lengths, depth, share of digits, character entropy,
number of parameters, and how often URLs under the same top-level domain were
blocked among the labelled ones.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.sampling import bounded_sample
from tarmac.session import checkpoint_root

ALLOW, BLOCK = "allow", "block"
FEATURES = ("length", "host_length", "host_labels", "depth", "digits", "entropy", "parameters", "hyphens", "secure", "suffix_blocked")
# Labelled URLs that the trees are trained on, at most.
TRAINING_URLS = 10_000


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the path, letters A to Z in lower case; empty without ``://`` or for null."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1), upper, lower)


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; empty without ``://`` or for null."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest of ``rules`` (host and path start, as in ``example.org/en/``) that fits, else null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        is_host = (host == name) | F.endswith(host, F.lit("." + name))
        fits.append(F.when(is_host & F.startswith(path, F.lit(slash + rest)), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add numbers that describe ``url``, and ``suffix``, the last label of its host."""
    url = F.coalesce("url", F.lit(""))
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    length = F.greatest(F.length(url), F.lit(1))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c))) / length
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda acc, c: acc - F.when(c == "", 0.0).otherwise(share(c) * F.log2(share(c))))
    count = lambda text, mark: F.length(text) - F.length(F.replace(text, F.lit(mark)))
    parameters = F.when(F.contains(url, F.lit("?")), 1 + count(url, "&")).otherwise(0)
    numbers = {
        "length": F.length(url),
        "host_length": F.length(host),
        "host_labels": count(host, "."),
        "depth": count(path, "/"),
        "digits": (F.length(url) - F.length(F.translate(url, "0123456789", ""))) / length,
        "entropy": entropy,
        "parameters": parameters,
        "hyphens": count(url, "-"),
        "secure": F.startswith(url, F.lit("https")),
    }
    return urls.withColumns({k: v.cast("double") for k, v in numbers.items()} | {"suffix": F.substring_index(host, ".", -1)})


@dataclass
class UrlModel:
    """``suffixes``: share of blocked URLs by top-level domain; without ``trees`` every URL gets ``usual``."""

    usual: str
    blocked: float = 0.0
    suffixes: DataFrame | None = None
    trees: PipelineModel | None = None

    def described(self, urls: DataFrame) -> DataFrame:
        known = F.broadcast(self.suffixes)  # no more rows than labelled URLs in training
        return lexical_features(urls).join(known, "suffix", "left").fillna({"suffix_blocked": self.blocked})


def train_url_model(labelled: DataFrame, size: int = TRAINING_URLS) -> UrlModel:
    """Fit the trees on at most ``size`` different rows of ``labelled`` (``url``, ``blocked`` 0 or 1).

    A URL counts once, however many pages have it.

    With labels of one kind only, or none, no tree can be grown: that kind,
    or ``allow``, becomes the verdict for all URLs.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler

    different = labelled.select("url", F.col("blocked").cast("double").alias("blocked")).distinct()
    sample = bounded_sample(different, size, "url")
    checkpoint_root(labelled.sparkSession)
    sample = sample.repartition(1).checkpoint()
    share = sample.agg(F.avg("blocked")).first()[0]
    if share in (None, 0.0, 1.0):
        return UrlModel(BLOCK if share else ALLOW)
    # Ten URLs of the usual mix are added to each domain, so that rare ones stay near it.
    smoothed = (F.sum("blocked") + 10 * share) / (F.count(F.lit(1)) + 10)
    suffixes = lexical_features(sample).groupBy("suffix").agg(smoothed.alias("suffix_blocked"))
    model = UrlModel(BLOCK if share > 0.5 else ALLOW, share, suffixes)
    trees = GBTClassifier(labelCol="blocked", featuresCol="features", maxDepth=4, maxIter=10, seed=1)
    model.trees = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), trees]).fit(
        model.described(sample).select("blocked", *FEATURES)
    )
    return model


def judge_urls(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    URLs that a rule fits get its verdict and serve as labelled examples for
    the trees, which judge the rest.  Null URLs and URLs without ``://`` have
    an empty host and path, so no rule fits them.
    """
    parts = pages.select("page_id", "url").withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    ruled = parts.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    of_rule = [F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()]
    ruled = ruled.withColumn("verdict", F.coalesce(*of_rule, F.lit(None).cast("string")))
    model = train_url_model(ruled.filter("verdict is not null").withColumn("blocked", F.col("verdict") == BLOCK))
    if model.trees is None:
        return ruled.withColumn("verdict", F.coalesce("verdict", F.lit(model.usual)))
    judged = model.trees.transform(model.described(ruled))
    own = F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)
    return judged.select("page_id", "url", "host", "path", "rule", F.coalesce("verdict", own).alias("verdict"))
