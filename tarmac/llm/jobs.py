"""The text operators as jobs over a folder of tables, one function each.

Every job takes ``(spark, table_folder)``, reads whole tables and returns one
row per input row or query, with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.bpe import decode_ids, encode_texts
from tarmac.llm.divergence import source_divergence
from tarmac.llm.language import fit_language_model, identify_language
from tarmac.llm.licenses import index_notices, scan_licenses
from tarmac.llm.line_quality import fit_quality_model, score_quality
from tarmac.llm.mixing import measured, mix_sources, plan_mix
from tarmac.llm.near_duplicates import near_duplicates
from tarmac.llm.outliers import apply_quality_rules
from tarmac.llm.passages import remove_repeated_passages
from tarmac.llm.resampling import resample_to_target
from tarmac.llm.sampling import held_out
from tarmac.llm.scratch import Scratch
from tarmac.llm.url_filter import ALLOW, BLOCK, judge_urls
from tarmac.llm.vector_search import most_similar
from tarmac.sources.tables import read_table

# Host and path start of URLs that are known to be wanted or not.
URL_RULES = {"org/": ALLOW, "example.org/es/": BLOCK, "example.org/en/1": BLOCK, "com/fr/": ALLOW, "com/de/": BLOCK}


def rank_file() -> str:
    """The multilingual byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts for each document, whether it fails the fixed limits, and whether it is kept."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return apply_quality_rules(read_table(spark, root, "documents")).select(*columns, "distance")


def passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from each document because an earlier one has the same 50-word passage."""
    kept = remove_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block each page by its URL."""
    return judge_urls(read_table(spark, root, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def token_round_trip(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Token count and digests of the ids of each document, and of the text decoded from them."""
    ranks = ranks or rank_file()
    encoded = encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), ranks)
    decoded = decode_ids(encoded.drop("text"), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    rows = measured(read_table(spark, root, "documents").select("doc_id", "source", "text")).drop("text")
    rows = Scratch(spark, "source_mix").store(rows, "measured")
    return mix_sources(rows, plan_mix(rows)).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates of each document, named by its smallest ``doc_id``."""
    found = near_duplicates(read_table(spark, root, "documents"))
    kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return found.select("doc_id", "n_shingles", "component_id", kept)


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return most_similar(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document, from a model that never saw the held-out third."""
    docs = read_table(spark, root, "documents")
    found = identify_language(docs.select("doc_id", "text"), fit_language_model(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document, from a model that never saw the labels of the held-out third."""
    docs = read_table(spark, root, "documents")
    found = score_quality(docs.select("doc_id", "text"), fit_quality_model(docs, read_table(spark, root, "labels")))
    return found.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts, and the score of every document."""
    return resample_to_target(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), percent=10)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document names or whose notice it carries."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return scan_licenses(docs, index_notices(docs))


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and the words that set each one apart."""
    return source_divergence(read_table(spark, root, "documents"))
