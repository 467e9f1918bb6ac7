"""A corpus from raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, table_folder)`` and returns a DataFrame that
is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.bpe import decode_ids, encode_texts
from tarmac.llm.jobs import rank_file
from tarmac.llm.line_quality import fit_quality_model, score_quality
from tarmac.llm.mixing import mixed_documents
from tarmac.llm.near_duplicates import drop_near_duplicates
from tarmac.llm.other_columns import restored, set_aside
from tarmac.llm.passages import remove_repeated_passages
from tarmac.llm.scratch import Scratch
from tarmac.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the line model finds more likely good than bad, columns unchanged; null texts count as empty."""
    model = fit_quality_model(docs, read_table(spark, root, "labels"))
    used = ("doc_id", "text")
    return restored(score_quality(set_aside(docs, *used), model).filter("quality_score >= 0.5"), docs.columns, *used)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates, columns unchanged; documents without words all stay."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without passages of 50 words and more that an earlier one has.

    A column ``n_chars`` follows the shorter text; all other columns are unchanged.
    """
    used = [c for c in docs.columns if c in ("doc_id", "text", "n_chars")]
    cut = remove_repeated_passages(set_aside(docs, *used), keep_layout=True)
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text")}
    new = {c: F.when(F.col("n_removed") > 0, changed[c]).otherwise(F.col(c)) for c in used if c in changed}
    return restored(cut.withColumns(new), docs.columns, *used)


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Whole documents, each as often as its source's share of the mix asks for."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers, and the digest of the text decoded from them."""
    encoded = encode_texts(docs, rank_file()).select("doc_id", "source", "lang", "token_ids")
    return decode_ids(encoded, rank_file()).select(*encoded.columns, F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("passages", cut_repeated_passages),
    ("mix", mix_by_source),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``; every stage's output is stored in the session's shared folder."""
    scratch = Scratch(spark, "corpus_pipeline")
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = scratch.store(stage(spark, docs, root), name)
    return docs
