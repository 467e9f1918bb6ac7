"""Versioned figures and the commit log below them: whole states only, reruns, failures, competing writers."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tarmac import jobs
from tarmac.plans import history
from tarmac.sources import tables
from tarmac.sources.commits import CommitLog
from tests.compare import assert_same_rows, spark_rows

SCHEMA = "part string, n bigint"


def _rows(spark, *rows):
    return spark.createDataFrame(rows, SCHEMA)


def _data_folders(folder: Path) -> int:
    return len(list((folder / "data").iterdir()))


def test_parts_are_replaced_together_and_older_commits_stay_readable(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path), "part")
    assert log.read(SCHEMA).count() == 0
    log.replace(_rows(spark, ("a", 1), ("b", 2)), ["a", "b"])
    log.replace(_rows(spark, ("b", 3)), ["b", "c"])
    assert sorted(map(tuple, log.read(SCHEMA).collect())) == [("a", 1), ("b", 3)]
    assert sorted(map(tuple, log.read(SCHEMA, commit=0).collect())) == [("a", 1), ("b", 2)]


def test_failed_write_changes_nothing_and_leaves_no_files(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path), "part")
    log.replace(_rows(spark, ("a", 1)), ["a"])
    broken = _rows(spark, ("a", 2)).withColumn("n", F.raise_error(F.lit("stopped")).cast("bigint"))
    with pytest.raises(Exception, match="stopped"):
        log.replace(broken, ["a"])
    assert log.commits() == [0] and _data_folders(tmp_path) == 1
    assert [tuple(r) for r in log.read(SCHEMA).collect()] == [("a", 1)]


def test_second_of_two_writers_fails(spark, tmp_path, monkeypatch):
    log, other = (CommitLog(spark, str(tmp_path), "part") for _ in range(2))
    log.replace(_rows(spark, ("a", 1)), ["a"])
    publish = log._publish

    def overtaken(number, live):
        other.replace(_rows(spark, ("a", 2)), ["a"])
        publish(number, live)

    monkeypatch.setattr(log, "_publish", overtaken)
    with pytest.raises(Exception, match="(?i)exist"):
        log.replace(_rows(spark, ("a", 3)), ["a"])
    assert [tuple(r) for r in other.read(SCHEMA).collect()] == [("a", 2)]
    assert _data_folders(tmp_path) == 2


def test_versions_added_day_by_day_equal_one_run(spark, odd, tmp_path):
    raw = tables.flight_snapshots(spark, odd)
    dates = sorted(r[0] for r in raw.select("date").distinct().collect() if r[0])
    log = history.figures_log(spark, str(tmp_path / "steps"))
    for last in (dates[len(dates) // 2], dates[-1], dates[-1]):
        steps = history.keep_delay_figures(log, raw.filter(F.col("date") <= F.lit(last)))
    assert log.commits() == [0, 1]
    assert_same_rows(spark_rows(steps), spark_rows(jobs.delay_figures_history(spark, odd, str(tmp_path / "once"))))


def test_full_figures_of_an_old_version(spark, sf01, tmp_path):
    raw = tables.flight_snapshots(spark, sf01)
    dates = sorted(r[0] for r in raw.select("date").distinct().collect())
    log = history.figures_log(spark, str(tmp_path))
    history.keep_delay_figures(log, raw)
    day = dates[len(dates) // 3]
    flights = history.flight_states(raw.filter(F.col("date") <= F.lit(day)))
    newest = flights.groupBy("flight_iata", "dep_time_utc").agg(F.max_by(F.struct("arr_iata", "flight_date", "delay"), "date").alias("s"))
    want = newest.groupBy("s.arr_iata", "s.flight_date").agg(F.count("*").alias("flights"), F.sum("s.delay").alias("delay_minutes"))
    got = history.figures_at(log, day).select("arr_iata", "flight_date", "flights", "delay_minutes")
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_corrected_old_date_shows_up_in_the_next_version(spark, tmp_path):
    # Made-up polls of one flight; the second run finds an older date corrected.
    columns = "flight_iata string, dep_time_utc string, _fetched_at string, arr_iata string, status string, dep_time_ts long, arr_delayed double, date date"
    polls = lambda delay, *days: spark.createDataFrame(
        [("XX1", "2025-01-01 10:00", f"2025-01-0{d}", "EWR", "landed", 1735725600, delay, None) for d in days], columns
    ).withColumn("date", F.to_date("_fetched_at"))
    log = history.figures_log(spark, str(tmp_path))
    history.keep_delay_figures(log, polls(5.0, 1))
    empty_day = polls(None, 2).withColumn("flight_iata", F.lit(None).cast("string"))
    changes = history.keep_delay_figures(log, polls(9.0, 1).unionByName(empty_day))
    got = [(str(r.version), r.change, r.delay_minutes) for r in changes.orderBy("version").collect()]
    assert got == [("2025-01-01", "added", 5), ("2025-01-02", "changed", 9)]
