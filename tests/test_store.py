"""Stored log jobs: append once, replace whole end dates, restart safely."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cohortscope.operators import outcomes
from cohortscope.operators.quality import new_log_rows
from cohortscope.plans import jobs
from cohortscope.plans.pipeline import ClassLogRun
from cohortscope.plans.store import LogStore, log_table_definition
from cohortscope.schemas import LOG_COLUMNS, LOG_SCHEMA
from cohortscope.sources.tables import Sources
from tests import golden


def _sorted(df):
    return sorted(tuple(r) for r in df.select(*LOG_COLUMNS).collect())


def test_daily_appends_once(spark, tmp_path):
    src = golden.sources(spark)
    store = LogStore(spark, str(tmp_path / "store"))
    first = jobs.daily_class_log(src, store, "20250127")
    assert first.count() == len(golden.EXPECTED_LOG)
    again = jobs.daily_class_log(src, store, "20250127")
    assert again.count() == 0
    stored = store.log()
    assert stored.count() == stored.distinct().count() == len(golden.EXPECTED_LOG)
    assert sorted((r.client_id, r.key, r.reason) for r in store.rejects().collect()) == [
        (102, "note", "value_too_long"),
        (104, "memo", "null_column"),
    ]


def test_backfill_equals_daily_runs_in_any_order(spark, tmp_path):
    src = golden.sources(spark)
    a = LogStore(spark, str(tmp_path / "a"))
    jobs.backfill_class_log(src, a, "2025-01-20", "2025-01-27")
    b = LogStore(spark, str(tmp_path / "b"))
    jobs.daily_class_log(src, b, "2025-01-27")
    jobs.daily_class_log(src, b, "2025-01-20")
    assert _sorted(a.log()) == _sorted(b.log())


def test_replace_after_correction(spark, tmp_path):
    src = golden.sources(spark)
    store = LogStore(spark, str(tmp_path / "store"))
    jobs.backfill_class_log(src, store, "2025-01-20", "2025-01-27")
    # a row stored for another end date must survive the replace
    other = store.log().limit(1).withColumn("finished_at", F.lit(dt.date(2024, 6, 1)))
    store.replace(other, dt.date(2024, 6, 1), dt.date(2024, 6, 1))
    # correction: client 104's readings are withdrawn and class 5 is no longer finished
    corrected = Sources(
        classes=src.classes.filter(F.col("id") != 1),
        orders=src.orders,
        leaves=src.leaves,
        entries=src.entries.filter(F.col("client_id") != 104),
        documents=src.documents,
    )
    result = jobs.class_log_replace(corrected, store, "2025-01-20", "2025-01-27")
    expected = ClassLogRun(corrected, "2025-01-20", "2025-01-27").log_rows
    assert _sorted(result) == _sorted(expected)
    assert store.log().filter(F.col("finished_at") == dt.date(2024, 6, 1)).count() == 1
    # rejects of the range now come from the corrected run only
    assert sorted((r.client_id, r.reason) for r in store.rejects().collect()) == [(104, "null_column")]


def test_replace_clears_a_date_whose_result_is_empty(spark, tmp_path):
    src = golden.sources(spark)
    store = LogStore(spark, str(tmp_path / "store"))
    jobs.daily_class_log(src, store, "2025-01-27")
    emptied = Sources(src.classes.filter(F.lit(False)), src.orders, src.leaves, src.entries, src.documents)
    assert jobs.class_log_replace(emptied, store, "2025-01-27").count() == 0
    assert store.log().count() == 0 and store.rejects().count() == 0


def _stop_before(monkeypatch, store, method):
    """The store's next runs stop there, with their rows written but not visible."""

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    monkeypatch.setattr(store, method, stop)


def test_restart_after_a_stopped_run(spark, tmp_path, monkeypatch):
    src = golden.sources(spark)
    whole = LogStore(spark, str(tmp_path / "whole"))
    jobs.daily_class_log(src, whole, "2025-01-27")
    stopped = LogStore(spark, str(tmp_path / "stopped")).ensure()
    with monkeypatch.context() as m:
        _stop_before(m, stopped, "_publish")
        with pytest.raises(KeyboardInterrupt):
            jobs.daily_class_log(src, stopped, "2025-01-27")
    assert stopped.log().count() == stopped.rejects().count() == 0
    jobs.daily_class_log(src, stopped, "2025-01-27")
    assert _sorted(stopped.log()) == _sorted(whole.log())
    assert sorted(tuple(r) for r in stopped.rejects().collect()) == sorted(tuple(r) for r in whole.rejects().collect())


def test_readers_see_the_last_version_while_a_date_is_written(spark, tmp_path, monkeypatch):
    src = golden.sources(spark)
    store = LogStore(spark, str(tmp_path / "store"))
    jobs.backfill_class_log(src, store, "2025-01-20", "2025-01-27")
    before, rejects, opened = _sorted(store.log()), store.rejects().count(), store.log()
    corrected = replace(src, entries=src.entries.filter(F.col("client_id") != 104))
    write, seen = store._write, []

    def watched(*args):
        write(*args)
        seen.append((_sorted(store.log()), store.rejects().count()))

    monkeypatch.setattr(store, "_write", watched)
    with monkeypatch.context() as m:
        _stop_before(m, store, "_publish")
        with pytest.raises(KeyboardInterrupt):
            jobs.class_log_replace(corrected, store, "2025-01-20", "2025-01-27")
    jobs.write_weekly_results(store, "2025-01-20", "2025-01-27")
    assert store.weekly().count() == outcomes.weekly_results(opened).count() > 0
    jobs.class_log_replace(corrected, store, "2025-01-20", "2025-01-27")
    assert len(seen) >= 3 and all(s == (before, rejects) for s in seen)
    assert _sorted(opened) == before  # a reader keeps the version it started with
    assert _sorted(store.log()) == _sorted(ClassLogRun(corrected, "2025-01-20", "2025-01-27").log_rows) != before


def test_the_same_rows_are_neither_compared_nor_written_again(spark, tmp_path, monkeypatch):
    src = golden.sources(spark)
    store = LogStore(spark, str(tmp_path / "store"))
    for job in (jobs.backfill_class_log, jobs.class_log_replace):
        job(src, store, "2025-01-20", "2025-01-27")
    written = []
    monkeypatch.setattr(store, "_write", lambda table, rows, sides: written.extend(sides))
    monkeypatch.setattr("cohortscope.plans.store.new_log_rows", None)
    assert jobs.backfill_class_log(src, store, "2025-01-20", "2025-01-27").count() == 0
    jobs.class_log_replace(src, store, "2025-01-20", "2025-01-27")
    assert written == []


def test_rows_of_earlier_runs_stay_until_a_replace(spark, tmp_path):
    src = golden.sources(spark)
    store = LogStore(spark, str(tmp_path / "store"))
    jobs.daily_class_log(src, store, "2025-01-27")
    fewer = replace(src, entries=src.entries.filter(F.col("client_id") != 102))
    before = _sorted(store.log())
    for _ in range(2):
        jobs.daily_class_log(fewer, store, "2025-01-27")
        assert set(before) <= set(_sorted(store.log()))
    jobs.class_log_replace(fewer, store, "2025-01-27")
    assert _sorted(store.log()) == _sorted(ClassLogRun(fewer, "2025-01-27").log_rows)


def test_runs_keep_their_counts(spark, tmp_path):
    src = golden.sources(spark)
    store = LogStore(spark, str(tmp_path / "store"))
    jobs.daily_class_log(src, store, "2025-01-27")
    run = ClassLogRun(src, "2025-01-27")
    (kept,) = store.runs().collect()
    assert (kept.job, kept.candidates, kept.rejected) == ("backfill", run.candidates.count(), run.rejected.count())
    assert kept.candidates == kept.accepted + kept.rejected


def test_lookup(spark, tmp_path):
    src = golden.sources(spark)
    store = LogStore(spark, str(tmp_path / "store"))
    jobs.daily_class_log(src, store, "2025-01-27")
    got = store.lookup(program_id=10, key="weight", from_date="2024-12-01", until_date="2024-12-12")
    # 60.0 is both the baseline and the first daily reading of client 102
    assert sorted(r.value for r in got.collect()) == ["60.0", "60.0", "79.6", "80.0", "80.5", "81.0"]


def test_table_definition(spark):
    src = golden.sources(spark)
    rows = log_table_definition(spark, src.classes, src.orders, src.entries).collect()
    assert [r.column_name for r in rows] == LOG_COLUMNS
    by = {r.column_name: r for r in rows}
    assert by["key"].max_length == 64 and by["value"].max_length == 32 and by["date"].max_length is None
    assert by["class_id"].data_type == "bigint" and by["week"].data_type == "int" and by["date"].data_type == "date"
    assert not any(r.nullable for r in rows)
    assert "excluded" in by["finished_at"].comment and "0 means no document" in by["by_measurements"].comment


def test_weekly_results_table(spark, tmp_path):
    src = golden.sources(spark)
    store = LogStore(spark, str(tmp_path / "store"))
    jobs.daily_class_log(src, store, "2025-01-27")
    written = jobs.write_weekly_results(store, "2025-01-27", "2025-01-27")
    stored = store.weekly()
    assert stored.columns == LOG_COLUMNS
    assert stored.count() == written.count() == len(golden.EXPECTED_LOG) - 1
    assert all(f.dataType.simpleString() == "string" for f in stored.schema.fields)


def test_weekly_results_of_an_emptied_end_date_go(spark, tmp_path):
    src = golden.sources(spark)
    store = LogStore(spark, str(tmp_path / "store"))
    jobs.daily_class_log(src, store, "2025-01-27")
    jobs.write_weekly_results(store, "2025-01-27", "2025-01-27")
    day = dt.date(2025, 1, 27)
    store.replace(store.log().limit(0), day, day)
    jobs.write_weekly_results(store, "2025-01-27", "2025-01-27")
    assert store.weekly().count() == 0


def test_new_log_has_its_columns(spark, tmp_path):
    store = LogStore(spark, str(tmp_path / "store")).ensure()
    plain = spark.read.parquet(store.log_path)
    assert {f.name: f.dataType for f in plain.schema} == {f.name: f.dataType for f in LOG_SCHEMA}
    assert plain.count() == store.log().count() == 0
    jobs.daily_class_log(golden.sources(spark), store, "2025-01-27")
    plain = spark.read.parquet(store.log_path)
    assert {f.name: f.dataType for f in plain.schema} == {f.name: f.dataType for f in LOG_SCHEMA}
    assert plain.count() == len(golden.EXPECTED_LOG)


def test_new_rows_are_compared_within_the_run_dates(spark, tmp_path):
    store = LogStore(spark, str(tmp_path / "store"))
    jobs.daily_class_log(golden.sources(spark), store, "2025-01-27")
    day = dt.date(2025, 1, 27)
    plan = new_log_rows(store.log(), store.in_range(day, day))._jdf.queryExecution().toString()
    assert "finished_at#" in plan and "2025-01-27" in plan.split("PartitionFilters")[-1]
