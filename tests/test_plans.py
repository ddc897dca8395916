"""Physical plans: no cartesian or nested-loop joins, no unpartitioned windows,
Python only for document text, filters pushed to the readings scan."""

import re

import pytest
from pyspark.sql import functions as F

from cohortscope.operators import readings
from cohortscope.operators.progress import implausible_readings
from cohortscope.plans import catalog
from cohortscope.plans.pipeline import ClassLogRun
from tests import golden

QUERIES = [
    "class_log_rows",
    "baseline_class_wide",
    "cohort_day_alignment",
    "entries_window_extract",
    "orphan_documents",
    "overlapping_enrolments",
    "leave_anomalies",
    "weekly_results",
    "client_daily_latest",
    "document_link_mismatch",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_cartesian_or_nested_loop(spark, data_dir, name):
    plan = _plan(getattr(catalog, name)(spark, str(data_dir / "sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    # every window is partitioned (an empty partition spec would send all rows to one task)
    assert "Window [" not in plan or "], [], [" not in plan


@pytest.mark.parametrize("name", ["class_log_rows", "daily_latest_readings", "baseline_readings", "weekly_results"])
def test_python_only_for_documents_and_long_numbers(spark, data_dir, name):
    plan = _plan(getattr(catalog, name)(spark, str(data_dir / "sf0.001")))
    assert "BatchEvalPython" not in plan
    # document text, and scores with numbers too long for Spark's decimals
    used = re.findall(r"ArrowEvalPython \[(\w+)\(", plan)
    assert len(used) == plan.count("ArrowEvalPython") <= 2
    assert len(set(used)) == len(used) and set(used) <= {"_parse_batch", "_exact_batch"}


def test_readings_scan_is_pruned_and_ranked_before_shuffle(spark, data_dir):
    # show scan filters in full rather than cut to 100 characters
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(catalog.daily_latest_readings(spark, str(data_dir / "sf0.001")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "body_entries" in line)
    assert "GreaterThanOrEqual(date," in scan and "LessThan(date," in scan
    assert "Not(StringEndsWith(key,min))" in scan
    # one top-1, above the shuffle that deals the readings out; nothing is sorted below it
    above, below = plan.split("REPARTITION_BY_COL")
    assert above.count("WindowGroupLimit") == 1
    assert "WindowGroupLimit" not in below and "Sort [" not in below


def test_enrolments_broadcast_when_small(spark, data_dir):
    plan = _plan(catalog.daily_latest_readings(spark, str(data_dir / "sf0.001")))
    assert "BroadcastHashJoin" in plan


def test_readings_of_a_heavy_client_are_split(spark):
    """Nearly all readings are of one client and metric."""
    rows = spark.range(0, 60_000, 1, 12).select(
        F.when(F.col("id") % 100 == 0, F.col("id")).otherwise(7).alias("client_id"), F.lit("weight").alias("key"),
        F.expr("date_add(DATE'2024-01-01', cast(id % 300 as int))").alias("date"),
        F.when(F.col("id") % 20_000 == 1, 800).otherwise(80).cast("decimal(9,1)").alias("number_value"),
    )
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    before = {name: spark.conf.get(name, None) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        found = implausible_readings(rows)
        assert [(r.client_id, r.issue) for r in found.collect()] == [(7, "far_off")] * 3
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_readings_are_ranked_without_the_columns_of_their_class(spark):
    run = ClassLogRun(golden.sources(spark), golden.RUN_DATE)
    ranked = readings.ranked_parts(readings.readings_in_windows(run.reading_plan, run.readings))
    assert not {"program_id", "user_id", "started_at", "finished_at", "extension_days"} & set(ranked.columns)


def test_readings_are_dealt_out_before_they_are_sorted(spark):
    """Else a task sorts all that it has read of the table, however much that is."""
    run = ClassLogRun(golden.sources(spark), golden.RUN_DATE)
    plan = _plan(readings.ranked_parts(readings.readings_in_windows(run.reading_plan, run.readings)))
    above, below = plan.split("REPARTITION_BY_COL")
    ranking = r"Sort \[class_id#\w+ ASC NULLS FIRST, client_id#\w+ ASC NULLS FIRST, key#"
    assert re.search(ranking, above) and not re.search(ranking, below)


def test_later_steps_read_only_what_they_need_of_the_candidates(spark):
    run = ClassLogRun(golden.sources(spark), golden.RUN_DATE).checkpoint_candidates()
    plan = _plan(run.checked.filter(F.col("reason").isNotNull()).select("class_id"))
    assert "IsNotNull(reason)" in plan and "ReadSchema: struct<class_id:bigint,reason:string>" in plan


def test_readings_are_tagged_in_compiled_code(spark):
    """Functions on array elements are interpreted for every reading, and the explode with them."""
    run = ClassLogRun(golden.sources(spark), golden.RUN_DATE)
    plan = _plan(readings.ranked_parts(readings.readings_in_windows(run.reading_plan, run.readings)))
    assert "Generate explode" in plan and "lambda" not in plan
