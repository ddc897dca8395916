"""Catching up with late readings, erasing clients, and reports between runs.

All rows are made up for the tests.
"""

import datetime as dt
from collections import Counter
from dataclasses import replace
from decimal import Decimal

import pytest
from cohortscope import schemas
from cohortscope.operators import outcomes
from cohortscope.operators.documents import partly_synced_documents
from cohortscope.operators.progress import running_class_report
from cohortscope.plans import jobs
from cohortscope.plans.pipeline import ClassLogRun
from cohortscope.plans.store import LogStore
from tests import golden

SPAN = ("2025-01-20", "2025-01-27")
NOON = dt.datetime(2025, 3, 1, 12)


def _entry(client, day, key, number=None, text=None, document=None, written=None):
    number = None if number is None else Decimal(number)
    return client, dt.date.fromisoformat(day), key, number, text, 1, document, written, written


def _rows(table):
    return Counter(map(tuple, table.collect()))


def test_catch_up_replaces_only_touched_end_dates(spark, tmp_path):
    # class 4 ends a week before the others and has client 101 too
    base = golden.sources(spark)
    base = replace(base, orders=base.orders.where("group_class_id <> 4 or client_id <> 101").unionByName(
        spark.createDataFrame([(4, 105, "registered")], schemas.ORDERS)
    ))
    store = LogStore(spark, str(tmp_path / "store"))
    jobs.backfill_class_log(base, store, *SPAN)
    jobs.write_weekly_results(store, *SPAN)
    late = [_entry(105, "2024-12-20", "weight", "71.5", written=NOON)] * 2 + [_entry(105, "2025-03-01", "weight", "70", written=NOON)]
    sources = replace(base, entries=base.entries.unionByName(spark.createDataFrame(late, schemas.ENTRIES)))
    before = _rows(store.in_range(dt.date(2025, 1, 27), dt.date(2025, 1, 27)))

    for _ in range(2):
        found = jobs.class_log_catch_up(sources, store, NOON, *SPAN).collect()
        assert [tuple(r) for r in found] == [(dt.date(2025, 1, 20), 2, 1)]
        assert _rows(store.in_range(dt.date(2025, 1, 27), dt.date(2025, 1, 27))) == before
        assert [r.value for r in store.weekly().where("finished_at = '2025-01-20'").collect()] == ["71.5"]
    assert jobs.class_log_catch_up(sources, store, NOON + dt.timedelta(1), *SPAN).count() == 0


def test_catch_up_finds_its_own_start(spark, tmp_path, monkeypatch):
    source = golden.sources(spark)
    store = LogStore(spark, str(tmp_path / "store"))
    noon = [_entry(102, "2024-12-20", "weight", "71.5", written=NOON)]
    base = replace(source, entries=source.entries.unionByName(spark.createDataFrame(noon, schemas.ENTRIES)))
    jobs.backfill_class_log(base, store, *SPAN)
    assert store.written_until(*map(dt.date.fromisoformat, SPAN)) == NOON
    late = [_entry(104, "2025-01-05", "weight", "64", written=NOON + dt.timedelta(1))]
    late += [_entry(101, "2024-12-21", "weight", "64", written=NOON - dt.timedelta(1))]  # taken in before, so not late
    sources = replace(base, entries=base.entries.unionByName(spark.createDataFrame(late, schemas.ENTRIES)))

    with monkeypatch.context() as m:  # stops after the log, before the weekly results

        def stop(*args):
            raise KeyboardInterrupt

        m.setattr(jobs, "write_weekly_results", stop)
        with pytest.raises(KeyboardInterrupt):
            jobs.class_log_catch_up(sources, store, None, *SPAN)
    found = jobs.class_log_catch_up(sources, store, None, *SPAN).collect()
    assert [(r.finished_at, r.changed_readings) for r in found] == [(dt.date(2025, 1, 27), 2)]
    assert store.weekly().where("client_id = 104").count() > 0
    # what was written at that very moment may be followed by more, so it is looked at again
    found = jobs.class_log_catch_up(sources, store, None, *SPAN).collect()
    assert [(r.finished_at, r.changed_readings) for r in found] == [(dt.date(2025, 1, 27), 1)]


def test_nightly_run_writes_what_changed(spark, tmp_path, monkeypatch):
    source = golden.sources(spark)
    store = LogStore(spark, str(tmp_path / "store"))
    first = {r.finished_at: r for r in jobs.nightly_run(source, store, *SPAN).collect()}
    assert all((r.added, r.removed) == (r.log_rows, 0) for r in first.values()) and len(first) == 2
    assert sum(r.rejected for r in first.values()) == store.rejects().count() == 2
    assert sum(r.candidates for r in first.values()) == ClassLogRun(source, *SPAN).candidates.count()
    assert jobs.nightly_run(source, store, *SPAN).count() == 0

    # another order state, so that one end date has no log any more
    changed = replace(source, classes=source.classes.where("id <> 4"))
    before = _rows(store.log())
    with monkeypatch.context() as m:

        def stop(*args):
            raise KeyboardInterrupt

        m.setattr(store, "note_changes", stop)
        with pytest.raises(KeyboardInterrupt):
            jobs.nightly_run(changed, store, *SPAN)
    assert _rows(store.log()) == before
    gone = first[dt.date(2025, 1, 20)].log_rows
    assert [tuple(r) for r in jobs.nightly_run(changed, store, *SPAN).collect()] == [(dt.date(2025, 1, 20), 0, 0, 0, 0, gone)]
    assert _rows(store.log()) == _rows(ClassLogRun(changed, *SPAN).log_rows)
    assert _rows(store.weekly()) == _rows(outcomes.weekly_results(store.log()))
    assert store.history().count() == 3


def test_compaction_keeps_all_rows(spark, tmp_path):
    store = LogStore(spark, str(tmp_path / "store"))
    jobs.backfill_class_log(golden.sources(spark), store, *SPAN)
    jobs.write_weekly_results(store, *SPAN)
    # more files than needed, and repeated rows
    many = store.log().unionByName(store.log()).checkpoint()
    store._write("log", many.repartition(4), {d: 1 - r.side for d, r in store.current("log").items() if r.rows})
    store.replace(many, *map(dt.date.fromisoformat, SPAN))
    tables = (store.log, store.rejects, store.weekly)
    before = [_rows(table()) for table in tables]
    report = jobs.compact_stored_tables(store).collect()
    assert [_rows(table()) for table in tables] == before
    assert {r.files for r in report} == {1}
    counts = Counter()
    for r in report:
        counts[r.table_name] += r.rows
    assert [counts[n] for n in ("log", "rejects", "weekly_results")] == [sum(b.values()) for b in before]
    versions = store.current("log")
    assert sorted(jobs.compact_stored_tables(store).collect()) == sorted(report) and store.current("log") == versions


def test_erased_clients_leave_no_rows(spark, tmp_path):
    store = LogStore(spark, str(tmp_path / "store"))
    jobs.backfill_class_log(golden.sources(spark), store, *SPAN)
    jobs.write_weekly_results(store, *SPAN)
    # another version of each date, so that both folders hold the clients
    jobs.class_log_replace(replace(golden.sources(spark), entries=golden.sources(spark).entries.where("client_id <> 101")), store, *SPAN)
    jobs.write_weekly_results(store, *SPAN)
    tables = {"log": store.log, "rejects": store.rejects, "weekly_results": store.weekly}
    before = {name: table().collect() for name, table in tables.items()}
    gone = {102, 999}

    removed = {(r.client_id, r.table_name): r.rows_removed for r in jobs.erase_clients(store, [102, None, 999, 102]).collect()}
    assert removed == {
        (c, name): sum(int(r.client_id) == c for r in rows) for c in gone for name, rows in before.items()
    }
    assert removed[102, "log"] and removed[102, "rejects"] and removed[102, "weekly_results"]
    for name, table in tables.items():
        assert _rows(table()) == Counter(tuple(r) for r in before[name] if int(r.client_id) not in gone)
        for folder in (name.split("_")[0], name.split("_")[0] + "_other"):
            assert spark.read.parquet(f"{store.root}/{folder}").where("client_id = 102").count() == 0
    assert store.complete_dates().count() == 8
    assert {r.rows_removed for r in jobs.erase_clients(store, [102]).collect()} == {0}
    assert jobs.erase_clients(store, []).count() == 0


def test_running_classes_on_a_day(spark):
    day = dt.date.fromisoformat
    classes = spark.createDataFrame(
        [(1, 1, None, 0, "ongoing", day("2025-01-01"), day("2025-02-01")), (2, 1, 7, 1, "ongoing", day("2025-01-01"), day("2025-02-01")),
         (3, 1, 7, 2, "finished", day("2024-12-01"), day("2025-01-10"))], schemas.CLASSES)
    orders = spark.createDataFrame([(1, 5, "registered"), (1, 6, "registered"), (2, 5, "registered"), (3, 5, "registered"), (3, 6, "registered")], schemas.ORDERS)
    leaves = spark.createDataFrame([(3, 6, day("2025-01-01"), day("2025-01-15"))], schemas.LEAVES)
    entries = spark.createDataFrame(
        [_entry(5, "2024-12-31", "weight", "80.0"), _entry(5, "2025-01-10", "weight", "78.5"), _entry(5, "2025-01-12", "note", text="fine"),
         _entry(5, "2025-01-20", "weight", "70.0")], schemas.ENTRIES)
    found = {(r.class_id, r.client_id): tuple(r)[2:] for r in running_class_report(classes, orders, leaves, entries, "2025-01-15").collect()}
    assert found == {
        (1, 5): (None, 15, day("2025-01-12"), 3, "80.0", "78.5", Decimal("-1.500000")),
        (1, 6): (None, 15, None, None, None, None, None),
        (3, 6): (7, 46, None, None, None, None, None),  # runs on for two weeks of leave
    }


def test_partly_synced_documents(spark):
    day = dt.date(2025, 1, 1)
    long = "60.05" + "0" * 30
    data = '{"weight": 70.25, "waist": "%s", "hip": "%s1", "note": "x", "fat": 20, "unused": 1}' % (long, long)
    documents = spark.createDataFrame(
        [(1, 5, day, "tanita", data), (2, 5, day, "FileUpload", data), (3, 5, None, "tanita", data), (4, 6, day, None, data)],
        schemas.DOCUMENTS)
    entries = spark.createDataFrame(
        [_entry(5, "2025-01-01", "weight", "70.2", document=1), _entry(5, "2025-01-02", "weight", "90", document=1),
         _entry(5, "2025-01-01", "waist", "60.0", document=1), _entry(5, "2025-01-01", "hip", "60.0", document=1),
         _entry(5, "2025-01-01", "note", text="other", document=1), _entry(5, "2025-01-01", "fat", document=1),
         _entry(5, "2025-01-01", "weight", "70.2", document=2), _entry(6, "2025-01-01", "weight", "70.2", document=3),
         _entry(6, "2025-01-01", "weight", "70.2", document=4)], schemas.ENTRIES)
    found = partly_synced_documents(documents, entries).collect()
    assert sorted(tuple(r) for r in found) == [(1, "fat", 5, day, "20", "missing"), (1, "hip", 5, day, long + "1", "different")]
