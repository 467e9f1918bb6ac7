"""Text operators against brute force, round trips and held-out accuracy, on rows built here."""

from __future__ import annotations

import hashlib
import random
import re
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm import bpe, chat, jobs, language, line_quality, mixing, outliers, url_filter, vector_search
from tarmac.llm import near_duplicates as near_duplicates_module
from tarmac.llm.near_duplicates import drop_near_duplicates, near_duplicates
from tarmac.llm.passages import level_lengths, remove_repeated_passages
from tarmac.llm.sampling import bounded_sample, draw
from tarmac.llm.scratch import Scratch
from tests.conftest import data_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, node string, n_words string"


def _rows() -> list[tuple]:
    """Made-up documents with copies, shared passages, repeated rows and ids, nulls and odd characters."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé世", k=rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared, base = prose(70), prose(300)
    texts = [prose(rng.randint(1, 200)) for _ in range(30)]
    texts += [prose(40) + "\n" + shared + "\t" + prose(30) for _ in range(10)]
    for _ in range(12):
        words = base.split()
        for _ in range(rng.randint(0, 12)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(words))
    texts += [base, base.upper(), "", " \n ", None, "one", "a b\x0bc\x0cd", "same " * 120, "same " * 90, prose(30_000)]
    rows = [(i, t, "en", f"s{i % 3}", "n", "w") for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (None, base, None, None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_level_lengths_double():
    assert level_lengths(50, 7) == [7, 14, 28, 50]
    assert level_lengths(50, 80) == [50]


@pytest.mark.parametrize("first", [None, 13])
def test_repeated_passages(docs, rows, first):
    owner: dict[tuple, int] = {}
    for doc_id, text, *_ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = WORD.findall(text or "")
        for i in range(len(words) - 49):
            owner.setdefault(tuple(words[i : i + 50]), doc_id)
    want = []
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - 49):
            if doc_id is not None and owner[tuple(words[i : i + 50])] < doc_id:
                gone.update(range(i, i + 50))
        want.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    found = remove_repeated_passages(docs, first_length=first)
    assert found.columns == ["doc_id", "text", "lang", "source", "node", "n_words", "n_removed", "kept_text"]
    assert Counter(map(tuple, found.select("doc_id", "n_words", "n_removed", "kept_text").collect())) == Counter(want)
    assert sum(r[2] for r in want) > 500
    layout = remove_repeated_passages(docs, keep_layout=True).collect()
    assert all(r.kept_text == (r.text or "") for r in layout if not r.n_removed)
    assert all(WORD.findall(r.kept_text) == k[3].split() for r in layout for k in want if r.doc_id == k[0] is not None)


def _near_duplicate_groups(rows):
    """Rows of id, set size and component, the smallest id of each group and each row's group, by comparing all pairs."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for _, text, *_ in rows:
        words = WORD.findall((text or "").translate(lower))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return Counter((r[0], len(s), smallest[g]) for r, s, g in zip(rows, sets, group)), smallest, group


def _found_groups(docs):
    return Counter(map(tuple, near_duplicates(docs).select("doc_id", "n_shingles", "component_id").collect()))


def test_near_duplicates(docs, rows):
    want, smallest, group = _near_duplicate_groups(rows)
    assert _found_groups(docs) == want
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(
        {r[0] for r, g in zip(rows, group) if r[0] is not None and r[0] == smallest[g]}
    )


def test_large_group_of_loose_copies(spark, monkeypatch):
    """Copies of one text, many too far from each other to be linked, in bands that take several blocks."""
    monkeypatch.setattr(near_duplicates_module, "SMALL_BAND", 4)
    monkeypatch.setattr(near_duplicates_module, "BLOCK", 15)
    rng = random.Random(8)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(120):
        words = list(base)
        for at in rng.sample(range(150), rng.randint(1, 9)):
            words[at] = f"x{rng.randrange(40)}"
        rows.append((i, " ".join(words)))
    want, smallest, _ = _near_duplicate_groups(rows)
    assert 5 < len(smallest) < 115
    assert _found_groups(spark.createDataFrame(rows, "doc_id long, text string")) == want



def test_quality_rule_counts(docs, rows):
    want = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        want.append((doc_id, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), failed))
    found = outliers.apply_quality_rules(docs).drop("lang", "source", "distance")
    assert Counter(tuple(r)[:-1] for r in found.collect()) == Counter(want)
    assert not found.filter("base_failed and kept").count()


def test_outliers_are_found(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join("".join(rng.choices("abcdefg", k=rng.randint(2, 8))) for _ in range(n))
    rows = [(i, prose(rng.randint(50, 400)), "en", "a") for i in range(400)]
    rows += [(1000 + i, " ".join(w + "&&&" for w in prose(100).split()), "en", "a") for i in range(40)]
    kept = outliers.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert sorted(r.doc_id for r in kept.filter("kept").collect()) == list(range(400))


DOCUMENT = "doc_id long, text string, lang string, source string"


def _prose(rng, words, mark=""):
    return " ".join("".join(rng.choices("abcdefg", k=rng.randint(2, 8))) + mark for _ in range(words))


@pytest.mark.parametrize("percent", [35, 40])
def test_copies_of_one_junk_page_are_outliers(spark, percent):
    """Made-up junk, the same page many times over, does not pass as the usual content of its source."""
    rng = random.Random(6)
    junk = _prose(rng, 100, "&&&")
    rows = [(i, junk if i < 10 * percent else _prose(rng, rng.randint(50, 400)), "en", "a") for i in range(1000)]
    kept = outliers.apply_quality_rules(spark.createDataFrame(rows, DOCUMENT)).filter("kept")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(10 * percent, 1000))


@pytest.mark.parametrize("size", [2, 30, 150])
def test_small_sources_are_judged_by_themselves(spark, size):
    """A clean source rich in symbols stays whole beside small sources of prose; junk in those does not."""
    rng = random.Random(7)
    rows = [(i, _prose(rng, rng.randint(50, 400)), "en", f"prose{i % 5}") for i in range(500)]
    rows += [(1000 + i, _prose(rng, rng.randint(50, 400), rng.choice(["&", "<>", "&&&"])), "en", "code") for i in range(size)]
    rows += [(2000 + i, _prose(rng, 100, "&&&"), "en", f"prose{i}") for i in range(5)]
    kept = outliers.apply_quality_rules(spark.createDataFrame(rows, DOCUMENT)).filter("kept")
    assert sorted(r.doc_id for r in kept.collect()) == [*range(500), *range(1000, 1000 + size)]


def test_scatter_does_not_depend_on_one_start(spark):
    """Made-up statistics whose medians lie between a long, narrow majority and a round cluster beside it."""
    rng, names = random.Random(0), list(outliers.LEAST_DEVIATION)
    along = [rng.gauss(0, 6) for _ in range(240)]
    rows = [[t, t + rng.gauss(0, 0.3), rng.gauss(0, 0.3) - t, rng.gauss(0, 0.3)] for t in along]
    rows += [[at + rng.gauss(0, 0.8) for at in (5, -5, 5, 0)] for _ in range(160)]
    middle = [statistics.median(column) for column in zip(*rows)]
    rows = [(1, i < 240, *(x - m for x, m in zip(row, middle))) for i, row in enumerate(rows)]
    df = spark.createDataFrame(rows, ["group", "usual", *names])
    groups = outliers._Groups(df, Scratch(spark, "test"), names)
    near = groups.attach(groups.settled()).select("usual", (groups.distance() <= outliers.MAX_DISTANCE).alias("near"))
    assert near.filter("usual = near").count() == 400


def test_mix_meets_targets(docs, rows):
    measured = mixing.measured(docs)
    found = mixing.mix_sources(measured, mixing.plan_mix(measured)).collect()
    by_source = {s: [r for r in found if r.source == s] for s in ("s0", "s1", "s2", None)}
    total = sum(r.size for r in found)
    assert abs(sum(own[0].target for own in by_source.values()) - 1.5 * total) < 1e-3
    for own in by_source.values():
        assert own[0].source_size == sum(r.size for r in own)
        assert own[0].target <= 2 * own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 3
        assert all(0 <= r.taken <= 2 * r.size for r in own)


def test_tree_encoding_equals_whole_encoding():
    with open(jobs.rank_file(), "rb") as f:
        ranks = bpe.read_ranks(f.read())
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    import tiktoken

    whole = tiktoken.Encoding("whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tree, rng = bpe.TreeEncoder(ranks, leaf_chars=3), random.Random(1)
    parts = [" ", "  ", "\n", "'", "'s", "'re", "'l", "l", "a", "é", "12", "!", "世", "😀", "\x85", "\x1f", "<|endoftext|>"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        ids = tree.encode(text)
        assert ids.tolist() == whole.encode_ordinary(text), repr(text)
        assert bpe.decode(ids, tokens) == text.encode()


def test_long_runs_of_white_space(monkeypatch):
    with open(jobs.rank_file(), "rb") as f:
        ranks = bpe.read_ranks(f.read())
    import tiktoken

    whole = tiktoken.Encoding("whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = {rank: token for token, rank in ranks.items()}
    tree, rng = bpe.TreeEncoder(ranks, leaf_chars=3), random.Random(4)
    long = "a" + " " * 1_500_000 + "b" + "\n" * 1_500_000
    assert b"".join(tokens[i] for i in tree.encode(long).tolist()) == long.encode()
    monkeypatch.setattr(bpe, "LONG_RUN", re.compile(f"[{bpe.WHITE_SPACE}]{{3,}}"))
    for _ in range(3000):
        text = "".join(rng.choices([" ", " ", "\n", "\t", "\u3000", "\x1f", "\x85", "a", "'s", "!"], k=rng.randint(0, 25)))
        assert tree.encode(text).tolist() == whole.encode_ordinary(text), repr(text)


@pytest.mark.parametrize("doc_id", [None, 2])
def test_samples_of_rows_that_share_an_id(spark, doc_id):
    rows = spark.range(50_000).select(F.lit(doc_id).cast("long").alias("doc_id"), F.lit("same").alias("text"))
    assert bounded_sample(rows, 3000, "doc_id", "text").count() == 3000
    different = rows.select("doc_id", F.rand(1).cast("string").alias("text"))
    assert bounded_sample(different, 3000, "doc_id", "text").distinct().count() == 3000


def test_columns_with_the_names_of_new_ones_survive(spark):
    names = ["size", "sampling_key", "target", "taken", "text_key", "row_key", "n_words", "n_removed", "kept_text", "quality_score"]
    docs = spark.range(40).select(
        F.col("id").alias("doc_id"),
        F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(60)), lambda i: F.xxhash64(i, "id"))).alias("text"),
        F.lit("s").alias("source"),
        *[F.concat(F.lit(name), "id").alias(name) for name in names],
    )
    same = lambda found: all(row[name] == f"{name}{row.doc_id}" for row in found for name in names)
    kept, cut, mixed = drop_near_duplicates(docs), corpus_pipeline.cut_repeated_passages(spark, docs, ""), mixing.mixed_documents(docs)
    for found in (kept, cut, mixed):
        assert found.columns == docs.columns and found.count() >= 40 and same(found.collect())


def test_mix_follows_weights_and_quality(spark):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.array(*map(F.lit, "abcd"))[(F.col("id") % 4).cast("int")].alias("source"), F.repeat(F.lit("w "), F.lit(25)).alias("text")
    )
    rows = mixing.measured(docs, quality=F.when(F.col("doc_id") % 8 < 4, 1.0).otherwise(0.01))
    found = mixing.mix_sources(rows, mixing.plan_mix(rows, weights=(5, 2, 1), total_share=0.5))
    taken = {r.source: r.taken for r in found.groupBy("source").agg(F.sum("taken").alias("taken")).collect()}
    parts = {"a": 5, "b": 2, "c": 1, "d": 5}
    assert all(abs(taken[s] - 50_000 * part / 13) <= 1 for s, part in parts.items())
    # Half of every source's documents weigh a hundred times as much as the others.
    assert found.filter("source = 'b' and taken > 0 and doc_id % 8 >= 4").count() < 20


def test_whole_pipeline(spark):
    root = f"{data_root()}/sf0.001"
    docs = {r.doc_id: r for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    found = corpus_pipeline.run(spark, root).collect()
    assert len({r.doc_id for r in found}) > len(docs) / 4
    digests = {i: hashlib.sha256((r.text or "").encode()).hexdigest() for i, r in docs.items()}
    # Most texts come out as they went in, the others without their repeated passages.
    assert sum(r.decoded_sha256 == digests[r.doc_id] for r in found) > 0.8 * len(found)
    assert all(r.source == docs[r.doc_id].source for r in found)


def test_token_columns(docs, rows):
    encoded = bpe.encode_texts(docs, jobs.rank_file())
    back = bpe.decode_ids(encoded, jobs.rank_file()).select("text", "decoded").collect()
    assert len(back) == len(rows) and all(bytes(r.decoded) == (r.text or "").encode() for r in back)


def test_corpus_tokens_decode_to_their_texts(spark, docs, rows):
    found = corpus_pipeline.tokenize(spark, docs, "").select("doc_id", "decoded_sha256").collect()
    assert Counter(map(tuple, found)) == Counter((r[0], hashlib.sha256((r[1] or "").encode()).hexdigest()) for r in rows)


def test_turns_read_back():
    # Made-up turns whose texts hold the template's own marks.
    rng = random.Random(3)
    parts = ["[INST] ", "[/INST]", " [/INST]", "</s>", "\\", "<\\/s>", "[\\INST]", "\n", "a", " ", "<", "[", "/s>", "INST]"]
    for _ in range(3000):
        turns = [(rng.choice(["user", "assistant", "a\nb", "", "\\-"]), "".join(rng.choices(parts, k=rng.randint(0, 7)))) for _ in range(3)]
        assert [t[:2] for t in chat.parse("".join(chat.render(*t) for t in turns))] == turns


def test_conversations(spark):
    # Made-up conversations, out of order, with nulls.
    turns = [(1, 1, "assistant", "é </s>"), (1, 0, "user", "hi"), (None, None, None, None), (1, 2, "assistant", None)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(df)).collect()}
    assert set(found) == {1, None} and found[None].n_turns == 1
    assert found[1].turns_sha256 == hashlib.sha256("user\nhi\nassistant\né </s>\nassistant\n\n".encode()).hexdigest()
    assert (found[1].loss_chars, found[1].loss_sha256) == (6, hashlib.sha256("é </s>".encode()).hexdigest())


def test_turns_are_escaped_before_conversations_are_gathered(spark):
    # Made-up turns.
    turns = spark.createDataFrame([(1, i, "user", "</s>") for i in range(9)], "conv_id long, turn int, role string, text string")
    plan = chat.format_conversations(turns)._jdf.queryExecution().executedPlan().toString()
    assert len(plan[plan.index("Exchange") :].split("MapInArrow")) == 2


def test_url_rules(spark):
    urls = {
        "https://A.Org/x?y": ("a.org", "/x", "org/"), "http://m.example.org/es/1": ("m.example.org", "/es/1", "example.org/es/"),
        "http://borg/x": ("borg", "/x", None), "http://a.com": ("a.com", "", None), "a.org/x": ("", "", None), None: ("", "", None),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    found = url_filter.judge_urls(pages, jobs.URL_RULES).collect()
    assert {r.url: (r.host, r.path, r.rule) for r in found} == urls
    assert all(r.verdict in ("allow", "block") for r in found)


def test_urls_of_many_pages_train_once(spark):
    urls = [(f"https://a{i}.org/{'x' * i}", i % 2) for i in range(6)]
    labelled = spark.createDataFrame(urls * 200, "url string, blocked int")
    assert url_filter.train_url_model(labelled, size=10).trees is not None


def test_best_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD", 300)
    rng = random.Random(4)
    vectors = [(i, [round(rng.gauss(0, 1), 1) for _ in range(4)]) for i in range(1500)] + [(9000, None), (9050, [1.0, None, 0.0, 0.0]), (9100, [float("nan")] * 4)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    usable = {r.vec_id: r.v for r in df.select("vec_id", vector_search.whole_numbers(F.col("embedding")).alias("v")).collect() if r.v}
    want = set()
    for q in (i for i in usable if i % 50 == 0):
        best = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in vector_search.most_similar(df, F.col("vec_id") % 50 == 0).collect()} == want


def test_held_out_accuracy(spark):
    root = f"{data_root()}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    spoken = jobs.document_languages(spark, root).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out and lang is not null")
    assert spoken.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.93
    labels = spark.read.parquet(f"{root}/labels.parquet")
    judged = jobs.document_quality(spark, root).join(labels, "doc_id").filter("held_out")
    assert judged.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.93


def test_empty_tables(spark, empty):
    assert remove_repeated_passages(empty).count() == 0
    assert near_duplicates(empty).count() == drop_near_duplicates(empty).count() == 0
    assert outliers.apply_quality_rules(empty).count() == 0
    assert mixing.mixed_documents(empty).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert line_quality.score_quality(empty, line_quality.fit_quality_model(empty, labels)).count() == 0
    assert language.identify_language(empty, language.fit_language_model(empty)).count() == 0
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), jobs.URL_RULES).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.most_similar(vectors, F.col("vec_id") % 50 == 0).count() == 0


def test_labelled_sample_is_counted_without_moving_texts(spark, monkeypatch):
    docs = spark.range(4000).selectExpr("id as doc_id", "concat('made up text ', id) as text")
    labels = spark.range(0, 4000, 2).selectExpr("id as doc_id", "cast(id % 4 / 2 as int) as quality")
    rows = docs.withColumn("drawn", draw("doc_id", "text")).join(labels.hint("merge"), "doc_id")
    want = bounded_sample(docs.join(labels, "doc_id"), 100, "doc_id", "text").collect()
    got = bounded_sample(rows, 100, "doc_id", "text", drawn="drawn").drop("drawn").collect()
    assert got == want
    seen = []
    monkeypatch.setattr(line_quality, "bounded_sample", lambda rows, *a, **k: seen.append((rows, k)) or bounded_sample(rows, *a, **k))
    line_quality.fit_quality_model(docs, labels, 50)
    counted, drawn = seen[0][0], seen[0][1]["drawn"]
    joined = counted.agg(F.max(drawn))._jdf.queryExecution().optimizedPlan().toString().split("Join")[1]
    assert "xxhash64" in joined and "AS text#" not in joined
