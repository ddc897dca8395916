"""The hand-made case end to end: every part of the class log."""

from cohortscope.operators import cohorts
from cohortscope.plans.pipeline import ClassLogRun
from tests import golden


def _run(spark, **sizing):
    return ClassLogRun(golden.sources(spark), golden.RUN_DATE, **sizing)


def test_whole_log(spark):
    run = _run(spark)
    assert golden.log_tuples(run.log_rows) == sorted(golden.EXPECTED_LOG)


def test_class_attributes_copied(spark):
    rows = _run(spark).log_rows.select("class_id", "program_id", "user_id", "started_at", "finished_at").distinct()
    got = {r.class_id: (r.program_id, r.user_id, str(r.started_at), str(r.finished_at)) for r in rows.collect()}
    assert got == {1: (10, 900, "2024-12-02", "2025-01-27"), 5: (11, 901, "2024-12-30", "2025-01-27")}


def test_salted_join_gives_the_same_log(spark):
    run = _run(spark, max_broadcast_rows=0, salt_buckets=4)
    assert not run.reading_plan.broadcastable
    assert golden.log_tuples(run.log_rows) == sorted(golden.EXPECTED_LOG)


def test_rejects(spark):
    got = sorted((r.client_id, r.key, r.reason) for r in _run(spark).rejected.collect())
    assert got == [(102, "note", "value_too_long"), (104, "memo", "null_column")]


def test_enrolments_and_extension(spark):
    run = _run(spark)
    assert sorted((r.class_id, r.client_id) for r in run.enrolments.collect()) == [(1, 101), (1, 102), (5, 104)]
    ext = {(r.class_id, r.client_id): (r.leave_days, r.extension_days) for r in run.extension.collect()}
    assert ext == {(1, 101): (6, 0), (1, 102): (9, 7)}


def test_range_is_union_of_days(spark):
    src = golden.sources(spark)
    wide = ClassLogRun(src, "2025-01-20", "2025-01-27").log_rows
    day1 = ClassLogRun(src, "20250120").log_rows
    day2 = ClassLogRun(src, "2025-01-27").log_rows
    assert sorted(wide.collect()) == sorted(day1.union(day2).distinct().collect())


def test_whole_weeks_round_down(spark):
    from pyspark.sql import functions as F

    from cohortscope.functions.values import whole_weeks

    df = spark.createDataFrame([(d,) for d in (-8, -7, -3, 0, 6, 7, 9, 13, 14)], "d long")
    got = [r[0] for r in df.select(whole_weeks(F.col("d"))).collect()]
    assert got == [-14, -7, -7, 0, 0, 7, 7, 7, 14]


def test_date_parameters():
    import datetime as dt

    assert cohorts.date_range("20250127") == (dt.date(2025, 1, 27), dt.date(2025, 1, 27))
    assert cohorts.date_range("2025-01-01", "2025-01-31") == (dt.date(2025, 1, 1), dt.date(2025, 1, 31))


def test_log_as_the_default_run_saw_it(spark):
    # the run of 2025-01-28 00:00 cannot see client 102's reading written on 2025-02-02
    run = ClassLogRun(golden.sources(spark), golden.RUN_DATE, as_of_run=True)
    late = (1, 102, "weight", 5, 63, "2025-02-02", "57.0", 8, 0)
    assert golden.log_tuples(run.log_rows) == sorted(r for r in golden.EXPECTED_LOG if r != late)
