"""Progress of participants during and after their classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions.changes import change, change_parts, mean_of_parts
from cohortscope.functions.values import DECIMAL_TEXT, class_day, ends_with_any
from cohortscope.operators import cohorts, readings
from cohortscope.operators.readings import EXCLUDED_SUFFIXES
from cohortscope.schemas import VALUE_MAX_LENGTH
from cohortscope.session import shared_dir

ENROLMENT_KEY = ["class_id", "client_id", "key"]


def programme_progress_curve(baseline: DataFrame, daily: DataFrame) -> DataFrame:
    """Mean change from baseline per programme, metric and week of the class.

    Of each enrolment and week the last numeric reading counts.  Weeks without
    one are left out, and weeks of a leave extension count on.
    """
    number = F.col("value").rlike(DECIMAL_TEXT) & (F.length("value") <= VALUE_MAX_LENGTH)
    start = baseline.where(number).select(*ENROLMENT_KEY, F.col("value").alias("before"))
    weeks = (
        daily.where(number)
        .groupBy("program_id", *ENROLMENT_KEY, F.ceil(F.col("which_day") / 7).cast("int").alias("class_week"))
        .agg(F.max_by("value", "date").alias("after"))
    )
    return (
        weeks.join(start, ENROLMENT_KEY)
        .withColumn("change", change_parts("after", "before"))
        .where(F.col("change").isNotNull())
        .groupBy("program_id", "key", "class_week")
        .agg(F.count("*").alias("enrolments"), mean_of_parts("change").alias("mean_change"))
    )


def daily_metric_series(daily: DataFrame, windows: DataFrame) -> DataFrame:
    """A value for every class day from an enrolment's first reading of a metric
    to the end of its window: that day's, or the last one before it.

    Each reading is repeated until the next one, so no calendar is joined.
    """
    following = F.lead("date").over(Window.partitionBy(*ENROLMENT_KEY).orderBy("date"))
    held = daily.join(windows.select("class_id", "client_id", "daily_until"), ["class_id", "client_id"])
    held = held.withColumn("until", F.coalesce(following, "daily_until"))
    series = held.select(
        *ENROLMENT_KEY, "started_at", "value", F.col("date").alias("measured_on"),
        F.explode(F.sequence("date", F.date_sub("until", 1))).alias("date"),
    )
    return series.select(*ENROLMENT_KEY, "date", class_day("date", "started_at").alias("which_day"), "value", "measured_on")


def results_after_class(
    daily: DataFrame, windows: DataFrame, latest: DataFrame, after_days: int = 90, within_days: int = 14
) -> DataFrame:
    """Per enrolment and metric: the last value in class, and the reading nearest
    the day ``after_days`` after the class window, at most ``within_days`` away.

    ``latest`` holds each client's last reading per metric and day.  Readings
    and follow-up periods meet by week, so a client with many readings is never
    compared day by day with all their classes.
    """
    week = lambda day: F.floor(F.unix_date(day) / 7)
    final = daily.groupBy(*ENROLMENT_KEY).agg(
        F.max("date").alias("final_date"), F.max_by("value", "date").alias("final_value")
    )
    final = final.join(windows.select("class_id", "client_id", "daily_until"), ["class_id", "client_id"])
    target = F.date_add("daily_until", after_days)
    wanted = final.select(
        *ENROLMENT_KEY, target.alias("target"),
        F.greatest("daily_until", F.date_sub(target, within_days)).alias("from_day"),
        F.date_add(target, within_days).alias("to_day"),
    ).where("from_day <= to_day")
    wanted = wanted.withColumn("week", F.explode(F.sequence(week(F.col("from_day")), week(F.col("to_day")))))
    later = latest.select("client_id", "key", F.col("date").alias("follow_date"), F.col("value").alias("follow_value"))
    nearest = F.struct(F.abs(F.datediff("follow_date", "target")), "follow_date", "follow_value")
    follow = (
        wanted.join(later.withColumn("week", week(F.col("follow_date"))), ["client_id", "key", "week"])
        .where(F.col("follow_date").between(F.col("from_day"), F.col("to_day")))
        .groupBy(*ENROLMENT_KEY)
        .agg(F.min(nearest).alias("nearest"))
        .select(*ENROLMENT_KEY, "nearest.follow_date", "nearest.follow_value")
    )
    return final.join(follow, ENROLMENT_KEY, "left").select(
        *ENROLMENT_KEY, "final_date", "final_value", "follow_date", "follow_value",
        change("follow_value", "final_value").alias("change"),
    )


def implausible_readings(entries: DataFrame, factor: float = 2, exclude_suffixes=EXCLUDED_SUFFIXES) -> DataFrame:
    """Readings below zero, or more than ``factor`` times above or below the
    client's typical value (the lower median) of the metric.

    The typical values are checkpointed first.  The join then only shuffles both
    sides, so Spark can split the readings of a client with very many.
    """
    numbers = entries.where(F.col("number_value").isNotNull() & ~ends_with_any("key", exclude_suffixes))
    numbers = numbers.select("client_id", "date", "key", "number_value")
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY number_value)").cast("decimal(9,1)")
    shared_dir(entries.sparkSession)
    typical = numbers.groupBy("client_id", "key").agg(median.alias("typical")).checkpoint(eager=True)
    value, usual, times = F.col("number_value"), F.col("typical"), F.lit(str(factor)).cast("decimal(9,3)")
    far = (usual > 0) & ((value > usual * times) | (value * times < usual))
    issue = F.when(value < 0, "negative").when(far, "far_off")
    return numbers.join(typical, ["client_id", "key"]).withColumn("issue", issue).where("issue is not null").select(
        "client_id", "date", "key", "number_value", "typical", "issue"
    )


def running_class_report(
    classes: DataFrame, orders: DataFrame, leaves: DataFrame, entries: DataFrame, as_of, **sizing
) -> DataFrame:
    """How each participant of a running class is doing on the day ``as_of``:
    the day of the class, the latest reading and the change in weight.

    A class runs for a participant until its end and their leave extension.
    Later readings are ignored; participants without readings are listed too.
    """
    day = F.lit(cohorts.date_range(as_of)[0])
    enrolled = cohorts.class_enrolments(cohorts.running_cohorts(classes, as_of), orders)
    enrolled = cohorts.with_extension(enrolled, cohorts.leave_extension(leaves))
    enrolled = enrolled.where(F.date_add("finished_at", F.col("extension_days")) > day)
    plan = readings.plan_for(enrolled, **sizing)
    found = readings.baseline_and_daily(plan, readings.clean_readings(entries.where(F.col("date") <= day)))
    daily, weight = F.col("part") == readings.DAILY, F.col("key") == "weight"
    latest = found.groupBy("class_id", "client_id").agg(
        F.max(F.when(daily, F.col("date"))).alias("last_date"),
        F.max(F.when(~daily & weight, F.col("value"))).alias("baseline_weight"),
        F.max(F.when(daily & weight, F.struct("date", "value"))).alias("latest"),
    )
    return (
        enrolled.join(latest, ["class_id", "client_id"], "left")
        .withColumn("latest_weight", F.col("latest.value"))
        .select(
            "class_id", "client_id", "user_id", (F.datediff(day, "started_at") + 1).alias("which_day"), "last_date",
            F.datediff(day, "last_date").alias("silent_days"), "baseline_weight", "latest_weight",
            change("latest_weight", "baseline_weight").alias("weight_change"),
        )
    )
