"""The salted join gives the same rows as the broadcast join; empty runs work."""

import pytest

from cohortscope.operators import outcomes, readings
from cohortscope.plans.pipeline import ClassLogRun
from cohortscope.plans.catalog import end_date_span
from cohortscope.sources import read_sources


def _both(spark, data_dir):
    src = read_sources(spark, str(data_dir / "sf0.01"))
    lo, hi = end_date_span(src)
    small = ClassLogRun(src, lo, hi)
    salted = ClassLogRun(src, lo, hi, max_broadcast_rows=0, salt_buckets=5)
    assert small.reading_plan.broadcastable and not salted.reading_plan.broadcastable
    return small, salted


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize(
    "build",
    [
        lambda r: r.log_rows,
        lambda r: r.orphans,
        lambda r: readings.baseline_class_wide(r.reading_plan, r.readings),
        lambda r: readings.cohort_day_alignment(r.reading_plan, r.readings),
        lambda r: outcomes.entries_window_extract(r.reading_plan, r.sources.entries),
        lambda r: outcomes.late_readings_for_rerun(r.reading_plan, r.readings),
    ],
    ids=["log", "orphans", "class_wide", "alignment", "extract", "late"],
)
def test_salted_equals_broadcast(spark, data_dir, build):
    small, salted = _both(spark, data_dir)
    assert _rows(build(salted)) == _rows(build(small))


def test_range_without_classes(spark, data_dir):
    run = ClassLogRun(read_sources(spark, str(data_dir / "sf0.001")), "1900-01-01")
    assert run.reading_plan.rows == 0 and run.reading_plan.first_day is None
    assert run.log_rows.count() == 0 and run.rejected.count() == 0 and run.orphans.count() == 0
