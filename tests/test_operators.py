"""Operators against brute-force versions on small, built inputs (including a hot key)."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from tarmac.operators.dedup import latest_per_key
from tarmac.operators.graph import connected_components
from tarmac.operators.joins import attach_group_counts, salt_hot_keys, skew_safe_join
from tarmac.operators.sequence import gap_runs, with_next, with_previous, with_running

BASE = dt.datetime(2025, 1, 6)


def _events(spark, n=600, seed=3):
    rng = random.Random(seed)
    rows = {}
    while len(rows) < n:
        key = "hot" if rng.random() < 0.4 else rng.choice(["a", "b", "c", None])
        ts = BASE + dt.timedelta(seconds=rng.randrange(0, 6 * 3600))
        rows[(key, ts)] = rng.randrange(3)
    data = sorted(((k, ts, v) for (k, ts), v in rows.items()), key=lambda r: (str(r[0]), r[1]))
    return spark.createDataFrame(data, "k string, ts timestamp_ntz, v int")


def test_previous_and_next_equal_plain_window(spark):
    df = _events(spark)
    w = Window.partitionBy("k").orderBy("ts")
    want = df.select("k", "ts", F.lag("ts").over(w).alias("p"), F.lead("v").over(w).alias("n")).collect()
    got_p = with_previous(df, ["k"], "ts", ["v"], bucket_seconds=600)
    got = with_next(got_p, ["k"], "ts", ["v"], bucket_seconds=900).select(
        "k", "ts", F.col("prev")["ts"].alias("p"), F.col("next")["v"].alias("n")
    )
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want), key=repr)


def test_running_sum_and_gap_runs(spark):
    df = _events(spark, seed=5)
    w = Window.partitionBy("k").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    want = {(r.k, r.ts): r.s for r in df.select("k", "ts", F.sum("v").over(w).alias("s")).collect()}
    got = with_running(df, ["k"], "ts", F.col("v"), "sum", "s", bucket_seconds=700).collect()
    assert {(r.k, r.ts): r.s for r in got} == want
    runs = {(r.k, r.ts): r.run_start for r in gap_runs(df, ["k"], "ts", 120, bucket_seconds=500).collect()}
    by_key: dict = {}
    for r in df.collect():
        by_key.setdefault(r.k, []).append(r.ts)
    for k, stamps in by_key.items():
        start = None
        prev = None
        for ts in sorted(stamps):
            if prev is None or (ts - prev).total_seconds() > 120:
                start = ts
            assert runs[(k, ts)] == start
            prev = ts


def test_latest_per_key_ignores_input_order(spark):
    rows = [("f1", "d", "2025-01-01", "x"), ("f1", "d", "2025-01-02", "y"), ("f1", "d", "2025-01-02", "z"),
            ("f1", None, "2025-01-01", "p"), ("f1", None, "2025-01-03", "q"), ("f2", "d", "2025-01-01", "r")]
    schema = "f string, d string, stamp string, payload string"
    a = latest_per_key(spark.createDataFrame(rows, schema), ["f", "d"], ["stamp"]).collect()
    b = latest_per_key(spark.createDataFrame(list(reversed(rows)), schema).repartition(3), ["f", "d"], ["stamp"]).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
    assert sorted(r.payload for r in a) == ["q", "r", "z"]


def test_salted_join_equals_plain_join(spark):
    large = spark.createDataFrame([(i, ["A", "B", "C", None][i % 4] if i % 3 else "A") for i in range(300)], "id int, k string")
    small = spark.createDataFrame([("A", 1), ("A", 2), ("B", 3)], "k2 string, w int")
    plain = large.join(small, large.k == small.k2, "left").select("id", "w").collect()
    salted = skew_safe_join(large, small, [("k", "k2")], how="left", salt_from=["id"], salts=7, max_broadcast_rows=0)
    assert sorted(map(tuple, salted.select("id", "w").collect()), key=repr) == sorted(map(tuple, plain), key=repr)
    counted = attach_group_counts(large, ["k"], "n", max_broadcast_rows=0).collect()
    sizes: dict = {}
    for r in large.collect():
        sizes[r.k] = sizes.get(r.k, 0) + 1
    assert all(r.n == sizes[r.k] for r in counted)


def test_only_hot_keys_are_replicated(spark):
    large = spark.createDataFrame([(i, "A" if i % 3 else None if i % 2 else f"k{i}") for i in range(300)], "id int, k string")
    small = spark.createDataFrame([("A", 1), ("A", 2), ("k6", 3), (None, 4)], "k2 string, w int")
    _, replicated = salt_hot_keys(large, small, [("k", "k2")], ["id"], salts=7, rows_per_salt=40)
    assert {(r.w, r["count"]) for r in replicated.groupBy("w").count().collect()} == {(1, 5), (2, 5), (3, 1), (4, 2)}
    for null_safe in (False, True):
        same = large.k.eqNullSafe(small.k2) if null_safe else large.k == small.k2
        for how in ("left", "inner"):
            salted = skew_safe_join(
                large, small, [("k", "k2")], how, ["id"], 7, max_broadcast_rows=0, null_safe=null_safe, rows_per_salt=40
            )
            plain = large.join(small, same, how).select("id", "w").collect()
            assert sorted(map(tuple, salted.select("id", "w").collect()), key=repr) == sorted(map(tuple, plain), key=repr)


def test_connected_components_union_find(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(100 + i, 101 + i) for i in range(30)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    members: dict = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    want = {n: min(members[find(n)]) for n in nodes}
    got = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert {r.node: r.component for r in got.collect()} == want
