"""On which days participants measured, where they were silent, and who will
probably stop."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.operators import cohorts
from cohortscope.operators.readings import clean_readings
from cohortscope.plans.sizing import EnrolmentPlan
from cohortscope.session import shared_dir

ENROLMENT = ["class_id", "client_id"]


def silent_stretches(
    classes: DataFrame, orders: DataFrame, measured: DataFrame, last_day: dt.date | None, min_days: int = 7, **sizing
) -> DataFrame:
    """Unbroken stretches of at least ``min_days`` class days on which a
    participant measured nothing, up to ``last_day``.

    ``measured`` holds the days ``(client_id, date)`` with a reading; repeats
    change nothing.  Days before the first and after the last reading count too.
    Without a last day no class has begun.
    """
    last_day = last_day or dt.date(1900, 1, 1)
    enrolled = cohorts.class_enrolments(cohorts.running_cohorts(classes, last_day), orders)
    end = F.least("finished_at", F.lit(last_day + dt.timedelta(1)))
    enrolled = enrolled.where("started_at < finished_at").select(*ENROLMENT, "started_at", end.alias("end"))
    plan = EnrolmentPlan.measure(enrolled, F.col("started_at"), F.col("end"), **sizing)
    inside = plan.join(plan.prune(measured.select("client_id", "date")), "client_id", ["date"]).where("date >= started_at and date < end")
    # at most one entry for each day of the class
    days = inside.groupBy(*ENROLMENT).agg(F.collect_set("date").alias("days"))
    around = F.concat(F.array(F.date_sub("started_at", 1), "end"), F.coalesce("days", F.array().cast("array<date>")))
    marks = enrolled.join(days, ENROLMENT, "left").select(*ENROLMENT, F.array_sort(around).alias("marks"))
    gaps = F.transform(
        F.sequence(F.lit(1), F.size("marks") - 1),
        lambda i: F.struct(
            F.date_add(F.get("marks", i - 1), 1).alias("silent_from"),
            F.date_sub(F.get("marks", i), 1).alias("silent_to"),
            (F.datediff(F.get("marks", i), F.get("marks", i - 1)) - 1).alias("silent_days"),
        ),
    )
    return marks.select(*ENROLMENT, F.inline(gaps)).where(F.col("silent_days") >= max(min_days, 1))


def _days_since(days: int) -> Column:
    return F.size(F.filter("seen", lambda d: d > F.date_sub("day", days)))


def stopping_risk(
    classes: DataFrame, orders: DataFrame, leaves: DataFrame, entries: DataFrame, as_of, days: int = 14, history_days: int = 364
) -> DataFrame:
    """How probable it is that each participant of a class running on ``as_of``
    measures nothing in the ``days`` after it.

    The same question is asked for earlier days, ``days`` apart, whose answer is
    known by ``as_of``, and a logistic regression learns from them.  It looks at
    how many days somebody measured in the last two and four weeks, which told
    more than longer habits or the days since the last reading.  Readings after
    ``as_of`` are never read, and without earlier cases every risk is a half.
    """
    today = cohorts.date_range(as_of)[0]
    first = today - dt.timedelta(history_days)
    enrolled = cohorts.class_enrolments(cohorts.running_cohorts(classes, today), orders)
    enrolled = cohorts.with_extension(enrolled, cohorts.leave_extension(leaves)).select(
        *ENROLMENT, "started_at", F.date_add("finished_at", F.col("extension_days")).alias("end")
    ).where(F.col("end") > F.lit(first))
    read = entries.where(F.col("date").between(F.lit(first - dt.timedelta(28)), F.lit(today)))
    # at most one entry for each day of the history
    measured = clean_readings(read).groupBy("client_id").agg(F.collect_set("date").alias("dates"))

    asked = F.array(*[F.lit(today - dt.timedelta(n)) for n in range(0, history_days + 1, days)])
    cases = enrolled.withColumn("day", F.explode(asked)).where("started_at <= day and day < end")
    cases = cases.join(measured, "client_id", "left").withColumn("dates", F.coalesce("dates", F.array().cast("array<date>")))
    cases = cases.withColumn("seen", F.filter("dates", lambda d: d <= F.col("day")))
    later = F.exists("dates", lambda d: (d > F.col("day")) & (d <= F.date_add("day", days)))
    shared_dir(entries.sparkSession)
    cases = cases.select(
        *ENROLMENT, "day", _days_since(14).alias("lately"), _days_since(28).alias("often"), (~later).cast("double").alias("stopped")
    ).checkpoint(eager=True)
    risk = _learned_risk(cases.where(F.col("day") < F.lit(today)))
    return cases.where(F.col("day") == F.lit(today)).select(*ENROLMENT, F.round(risk, 6).alias("risk"))


def _learned_risk(known: DataFrame) -> Column:
    """The probability of stopping, from ``lately`` and ``often``.

    Cases with the same habits count as one row with a weight, so the model
    learns from a few hundred rows, however many cases there are.  One made-up
    case of each outcome keeps it defined where all cases ended alike.
    """
    habits = known.groupBy("lately", "often", "stopped").agg(F.count("*").cast("double").alias("n"))
    both = known.sparkSession.createDataFrame([(0, 0, 1.0, 1.0), (0, 0, 0.0, 1.0)], habits.schema)
    features = VectorAssembler(inputCols=["x1", "x2"], outputCol="features")
    rows = habits.unionByName(both).select(F.sqrt("lately").alias("x1"), F.sqrt("often").alias("x2"), "stopped", "n")
    # in one order, so that the same cases give the same model
    rows = rows.coalesce(1).sortWithinPartitions("x1", "x2", "stopped", "n")
    model = LogisticRegression(labelCol="stopped", weightCol="n", regParam=1e-4).fit(features.transform(rows))
    lately, often = (float(c) for c in model.coefficients)
    return 1 / (1 + F.exp(-(F.lit(model.intercept) + lately * F.sqrt("lately") + often * F.sqrt("often"))))
