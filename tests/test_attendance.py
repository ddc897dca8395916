"""Silent stretches and the risk that participants stop measuring.

All small rows are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortscope import schemas
from cohortscope.operators.attendance import stopping_risk
from cohortscope.operators.progress import running_class_report
from cohortscope.operators.readings import clean_readings
from cohortscope.sources import read_sources
from cohortscope.streaming import silence
from cohortscope.streaming.sinks import stream_table

D = dt.date.fromisoformat
CLASSES = [
    (1, 10, 900, 0, "ongoing", D("2025-01-01"), D("2025-02-01")),
    (2, 10, 900, 0, "pending", D("2025-01-01"), D("2025-02-01")),
    (3, 10, 900, 2, "finished", D("2025-01-05"), D("2025-01-05")),
]
ORDERS = [(1, 7, "registered"), (1, 7, "registered"), (1, 8, "registered"), (1, 9, "cancelled"), (2, 7, "registered"), (3, 7, "registered")]


def _reading(client, day, number="80.0", key="weight"):
    return client, D(day), key, None if number is None else Decimal(number), None, 1, None, None, None


def _alerts(spark, source, out, classes, orders):
    stream = stream_table(spark, f"{source}/part-*", "body_entries", glob="*.parquet", max_files_per_trigger=1)
    silence.start_measured_days(stream, f"{out}/days", f"{out}/checkpoint").awaitTermination()
    found = silence.silence_alerts(spark, f"{out}/days", classes, orders).collect()
    return sorted((r.class_id, r.client_id, r.silent_from.day, r.silent_to.day, r.silent_days) for r in found)


def test_alerts_follow_late_readings_and_resume(spark, tmp_path):
    classes, orders = spark.createDataFrame(CLASSES, schemas.CLASSES), spark.createDataFrame(ORDERS, schemas.ORDERS)
    source, out = str(tmp_path / "entries"), str(tmp_path / "out")

    def arrive(part, *rows):
        spark.createDataFrame(rows, schemas.ENTRIES).coalesce(1).write.parquet(f"{source}/part-{part}")
        return _alerts(spark, source, out, classes, orders)

    # an empty reading on the 10th only shows how far time has come
    first = arrive(0, _reading(7, "2025-01-02"), _reading(9, "2025-01-10", None))
    assert first == [(1, 7, 3, 10, 8), (1, 8, 1, 10, 10)]
    # the stretches go on, and one ends
    second = arrive(1, _reading(7, "2025-01-20"), _reading(7, "2025-01-20"), _reading(7, "2025-01-19", key="weight_max"))
    assert second == [(1, 7, 3, 19, 17), (1, 8, 1, 20, 20)]
    # late readings split one and shorten the other
    third = arrive(2, _reading(7, "2025-01-10"), _reading(8, "2025-01-01"))
    assert third == [(1, 7, 3, 9, 7), (1, 7, 11, 19, 9), (1, 8, 2, 20, 19)]
    # and withdraw one; days after the class don't count
    fourth = arrive(3, _reading(7, "2025-01-05"), _reading(7, "2025-03-01"))
    assert fourth == [(1, 7, 11, 19, 9), (1, 7, 21, 31, 11), (1, 8, 2, 31, 30)]


def test_no_readings_no_alerts(spark, tmp_path):
    classes, orders = spark.createDataFrame(CLASSES, schemas.CLASSES), spark.createDataFrame(ORDERS, schemas.ORDERS)
    spark.createDataFrame([], schemas.ENTRIES).write.parquet(str(tmp_path / "entries/part-0"))
    assert _alerts(spark, str(tmp_path / "entries"), str(tmp_path / "out"), classes, orders) == []


def test_risk_without_history(spark):
    tables = [spark.createDataFrame(rows, schema) for rows, schema in
              ((CLASSES, schemas.CLASSES), (ORDERS, schemas.ORDERS), ([], schemas.LEAVES), ([], schemas.ENTRIES))]
    got = {(r.class_id, r.client_id): r.risk for r in stopping_risk(*tables, "2025-01-03").collect()}
    assert got == pytest.approx({(1, 7): 0.5, (1, 8): 0.5})


def test_risk_ranks_those_who_stop_first(spark, data_dir):
    """Over several days whose outcome is known but was not read."""
    s = read_sources(spark, str(data_dir / "sf0.1"))
    tables = s.classes, s.orders, s.leaves, s.entries.select("*").persist()
    days = [D("2025-01-20") + dt.timedelta(21 * n) for n in range(15)]
    measured = clean_readings(tables[3]).select("client_id", "date").distinct().persist()
    cases = []
    for day in days:
        risks = stopping_risk(*tables, day)
        active = measured.where((F.col("date") > F.lit(day)) & (F.col("date") <= F.lit(day + dt.timedelta(14))))
        active = active.select("client_id").distinct().withColumn("active", F.lit(True))
        cases += [(r.risk, r.active is None) for r in risks.join(active, "client_id", "left").collect()]
    stopped, stayed = [r for r, s in cases if s], [r for r, s in cases if not s]
    assert len(stopped) >= 50 and all(0 <= r <= 1 for r, _ in cases)
    right = sum((a > b) + (a == b) / 2 for a in stopped for b in stayed) / len(stopped) / len(stayed)
    assert right >= 0.78
    assert abs(sum(r for r, _ in cases) / len(cases) - len(stopped) / len(cases)) <= 0.05
    # the same enrolments as in the report, and later readings have no influence
    day = days[3]
    risks = {tuple(r) for r in stopping_risk(*tables, day).collect()}
    known = tables[3].where(F.col("date") <= F.lit(day))
    assert risks == {tuple(r) for r in stopping_risk(*tables[:3], known, day).collect()}
    report = running_class_report(*tables, day).select("class_id", "client_id").collect()
    assert sorted(r[:2] for r in risks) == sorted(map(tuple, report))
    tables[3].unpersist(), measured.unpersist()
