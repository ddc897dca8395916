"""Reports over the hand-made case, with expectations worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscope import schemas
from cohortscope.functions.json_fields import flatten_document
from cohortscope.operators import cohorts, documents, outcomes, quality, reports
from cohortscope.plans.pipeline import ClassLogRun
from cohortscope.schemas import LOG_SCHEMA
from tests import golden
from tests.compare import plan_text

D = dt.date.fromisoformat


def _run(spark, **kw):
    return ClassLogRun(golden.sources(spark), golden.RUN_DATE, **kw)


def test_weekly_results(spark):
    weekly = outcomes.weekly_results(_run(spark).log_rows)
    assert all(f.dataType.simpleString() == "string" for f in weekly.schema.fields)
    rows = weekly.collect()
    # every log row but client 101's weight of 2024-12-10, which a later day of week 50 replaces
    assert len(rows) == len(golden.EXPECTED_LOG) - 1
    assert not [r for r in rows if r.client_id == "101" and r.key == "weight" and r.date == "2024-12-10"]
    assert [r.which_day for r in rows if r.key == "so_score" and r.client_id == "104"] == ["-1"]


def test_reject_reason_counts(spark):
    got = sorted(tuple(r) for r in outcomes.reject_reason_counts(_run(spark).rejected).collect())
    assert got == [(1, D("2025-01-27"), "value_too_long", 1, 1), (5, D("2025-01-27"), "null_column", 1, 1)]


def test_enrolment_coverage(spark):
    run = _run(spark)
    got = {
        (r.class_id, r.client_id): tuple(r)[2:]
        for r in outcomes.enrolment_coverage(run.enrolments, run.baseline, run.daily, run.orphans).collect()
    }
    assert got == {
        (1, 101): (6, 8, True, D("2024-12-03"), D("2025-01-26"), 1),
        (1, 102): (3, 2, True, D("2024-12-02"), D("2025-02-02"), 0),
        (5, 104): (0, 2, True, None, None, 2),
    }


def test_change_and_summary(spark):
    run = _run(spark)
    change = outcomes.baseline_to_final_change(run.baseline, run.daily)
    got = {(r.class_id, r.client_id, r.key): (str(r.change), r.days) for r in change.collect()}
    assert got[(1, 101, "weight")] == ("-5.000000", 56)
    assert got[(1, 102, "weight")] == ("-3.000000", 62)
    assert (5, 104, "weight") not in got
    summary = {
        r.class_id: tuple(r)[1:]
        for r in outcomes.class_outcome_summary(run.cohorts, run.enrolments, run.daily, change, run.log_rows).collect()
    }
    assert summary == {1: (10, 900, 2, 2, 2, -4.0, 1), 5: (11, 901, 1, 0, 0, None, 1)}


def test_drift_shows_late_readings(spark):
    src = golden.sources(spark)
    as_seen = ClassLogRun(src, golden.RUN_DATE, as_of_run=True).log_rows
    fresh = ClassLogRun(src, golden.RUN_DATE).log_rows
    drift = quality.log_drift(as_seen, fresh, golden.RUN_DATE, golden.RUN_DATE)
    got = [(r.client_id, r.date, r.value, r.side) for r in drift.collect()]
    assert got == [(102, D("2025-02-02"), "57.0", "new")]


def test_stored_log_audit(spark):
    rows = [tuple(r) for r in _run(spark).log_rows.collect()]
    weight = next(r for r in rows if r[4] == "weight")
    score = next(r for r in rows if r[4] == "so_score")
    bad = [
        weight,  # a second copy of a stored row
        weight[:4] + ("k" * 65,) + weight[5:],
        weight[:9] + ("v" * 33,) + weight[10:],
        score[:9] + ("30.1",) + score[10:],
        weight[:12] + (None,),
    ]
    stored = spark.createDataFrame(rows + bad, _nullable_log(spark))
    got = sorted((r.key[:5] if r.key else None, r.issue) for r in quality.stored_log_audit(stored).collect())
    assert got == [
        ("kkkkk", "key_too_long"),
        ("so_sc", "bad_score"),
        ("weigh", "duplicate"),
        ("weigh", "duplicate"),
        ("weigh", "null_column"),
        ("weigh", "value_too_long"),
    ]


def _nullable_log(spark):
    from pyspark.sql import types as T

    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schemas.LOG_SCHEMA.fields])


def test_json_field_inventory(spark):
    docs = spark.createDataFrame(golden.DOCUMENTS, schemas.DOCUMENTS)
    flat = documents.explode_fields(docs.select(F.col("id").alias("document_id"), "provider", "data"))
    got = {(r.provider, r.key): tuple(r)[2:] for r in reports.json_field_inventory(flat).collect()}
    # brute force over the same documents
    want = {}
    for _, _, _, provider, data in golden.DOCUMENTS:
        kind, fields = flatten_document(data)
        for k, v in fields:
            docs_, nulls, numeric, longest = want.get((provider, k), (0, 0, 0, None))
            is_num = v is not None and v.lstrip("+-").replace(".", "", 1).isdigit()
            lengths = [x for x in (longest, len(v) if v is not None else None) if x is not None]
            longest = max(lengths) if lengths else None
            want[(provider, k)] = (docs_ + 1, nulls + (v is None), numeric + is_num, longest)
    assert got == want


def test_recover_one_document(spark):
    src = golden.sources(spark)

    def rows(class_id, document_id):
        df = documents.recover_one_document(src.classes, src.orders, src.documents, class_id, document_id)
        return sorted((r.client_id, r.key, r.value, r.week, r.which_day, r.source, r.bad_json) for r in df.collect())

    assert rows(1, 502) == [
        (101, "left_leg_muscle", "9.1", 51, 16, 12, False),
        (101, "weight", "79.5", 51, 16, 12, False),
        (101, "weight_max", "85", 51, 16, 12, False),
    ]
    # no window, provider or link test: the linked document 501 is returned too
    assert [r[1] for r in rows(1, 501)] == ["bmi", "weight"]
    # member 104 holds no order of class 1; unknown ids give nothing
    assert rows(1, 506) == [] and rows(99, 502) == [] and rows(1, 999) == []


def test_weekly_results_wide_matches_long(spark):
    weekly = outcomes.weekly_results(_run(spark).log_rows)
    wide = outcomes.weekly_results_wide(weekly)
    long_rows = weekly.collect()
    groups = {(r.class_id, r.client_id, r.week) for r in long_rows}
    assert wide.count() == len(groups)
    cells = {
        (r.class_id, r.client_id, r.week, k): r[k]
        for r in wide.collect()
        for k in wide.columns
        if k not in ("program_id", "class_id", "started_at", "finished_at", "client_id", "week", "user_id")
        and r[k] is not None
    }
    assert cells == {(r.class_id, r.client_id, r.week, r.key): r.value for r in long_rows}


def test_wide_columns_never_clash(spark, tmp_path):
    row = ("1", "2", "2025-01-01", "2025-02-01", "3", "9", "4")
    keys = ["program_id", "class_id", "started_at", "finished_at", "client_id", "week", "user_id"]
    weekly = spark.createDataFrame([(*row, k, f"v-{k}") for k in ("weight", "Weight", "week", "weight_2")], [*keys, "key", "value"])
    wide = outcomes.weekly_results_wide(weekly)
    assert wide.columns[7:] == ["Weight", "week_2", "weight_2", "weight_2_2"]
    wide.write.parquet(str(tmp_path / "wide"))
    assert spark.read.parquet(str(tmp_path / "wide")).first()[7:] == ("v-Weight", "v-week", "v-weight", "v-weight_2")


def test_change_too_large_for_its_column_is_null(spark):
    shape = "class_id long, client_id long, key string, date date, value string"
    day = dt.date(2025, 1, 1)
    side = lambda *values: spark.createDataFrame([(1, 2, f"k{i}", day, v) for i, v in enumerate(values)], shape)
    found = outcomes.baseline_to_final_change(side("1", "0.1234564", "5\n"), side("1000000000001", "0.1234569", "6")).collect()
    assert [None if r.change is None else float(r.change) for r in sorted(found)] == [None, 0.000001, None]


def test_small_groups_of_clients_are_counted_exactly(spark):
    shape = "date date, source int, client_id long"
    day = dt.date(2025, 1, 6)
    rows = [(day + dt.timedelta(weeks=g % 50), g // 50, g * 1000 + c) for g in range(400) for c in range(2 + g % 19)]
    found = reports.approx_active_clients_weekly(spark.createDataFrame(rows, shape)).collect()
    assert len(found) == 400 and all(round(r.clients_estimate) == r.readings for r in found)


def test_overlapping_leaves_find_each_other(spark):
    day = lambda n: dt.date(2025, 1, n)
    leaves = [(1, c, day(s), day(e)) for c in range(60) for s, e in ((2, 5), (4, 9), (9, 12))]
    leaves = spark.createDataFrame(leaves, schemas.LEAVES).repartition(8)
    orders = spark.createDataFrame([(1, c, "registered") for c in range(60)], schemas.ORDERS)
    classes = spark.createDataFrame([(1, 1, 1, 0, "finished", day(1), day(28))], schemas.CLASSES)
    found = cohorts.leave_anomalies(leaves, orders, classes).collect()
    assert sorted((r.client_id, r.start_date.day) for r in found) == [(c, s) for c in range(60) for s in (2, 4)]
    assert {r.issue for r in found} == {"overlap"}


def test_log_drift_reads_each_log_once(spark):
    row = (10, 1, D("2024-12-02"), D("2025-01-27"), "weight", 101, 50, 9, D("2024-12-10"), "80", 2, 1, 900)
    empty = (*row[:9], None, *row[10:])
    frame = lambda *rows: spark.createDataFrame(rows, T.StructType([T.StructField(f.name, f.dataType) for f in LOG_SCHEMA]))
    stale, new = (*row[:9], "81", *row[10:]), (*row[:9], "82", *row[10:])
    drift = quality.log_drift(frame(row, row, empty, stale, stale), frame(row, empty, new, new), row[3], row[3])
    assert sorted(map(tuple, drift.collect())) == [(*stale, "stale"), (*new, "new")]
    assert plan_text(drift).count("Scan ExistingRDD") == 2


def test_weekly_results_are_sorted_once(spark):
    log = _run(spark).log_rows.checkpoint()
    weekly = outcomes.weekly_results(log)
    for result in (weekly, outcomes.weekly_results_wide(weekly)):
        assert plan_text(result).count("- Sort [") == 1


def test_new_log_rows_are_found_in_one_sorted_pass(spark):
    row = (10, 1, D("2024-12-02"), D("2025-01-27"), "weight", 101, 50, 9, D("2024-12-10"), "80", 2, 1, 900)
    empty, new = (*row[:9], None, *row[10:]), (*row[:9], "82", *row[10:])
    frame = lambda *rows: spark.createDataFrame(rows, _nullable_log(spark))
    found = quality.new_log_rows(frame(row, row, new, new, empty, empty), frame(row, empty))
    # a null equals nothing, so its row counts as new
    assert sorted(r.value or "" for r in found.collect()) == ["", "82"]
    assert "HashAggregate" not in plan_text(found) and "Join" not in plan_text(found)


def test_stored_log_audit_keeps_no_table_of_all_rows(spark):
    row = (10, 1, D("2024-12-02"), D("2025-01-27"), "weight", 101, 50, 9, D("2024-12-10"), "80", 2, 1, 900)
    empty, twice = (*row[:9], None, *row[10:]), (*row[:9], "82", *row[10:])
    found = quality.stored_log_audit(spark.createDataFrame([row, twice, twice, empty, empty], _nullable_log(spark)))
    assert sorted((r.value or "", r.issue) for r in found.collect()) == [("", "null_column")] * 2 + [("82", "duplicate")] * 2
    assert "Aggregate" not in plan_text(found)
