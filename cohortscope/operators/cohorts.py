"""Classes, enrolments, leave and the date windows of each enrolment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions.values import whole_weeks

DUE_KINDS = (0, 2)
DUE_STATE = "finished"
RUNNING_STATES = ("ongoing", "finished")
REGISTERED = "registered"
BASELINE_BEFORE = 7
BASELINE_AFTER = 3


def _as_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    s = str(d)
    return dt.datetime.strptime(s, "%Y%m%d").date() if len(s) == 8 and s.isdigit() else dt.date.fromisoformat(s)


def date_range(from_date, until_date=None) -> tuple[dt.date, dt.date]:
    """Normalise run-date parameters (date, ISO text or yyyyMMdd text)."""
    lo = _as_date(from_date)
    hi = _as_date(until_date) if until_date is not None else lo
    return lo, hi


def finished_cohorts(classes: DataFrame, from_date, until_date=None, kinds=DUE_KINDS, state=DUE_STATE) -> DataFrame:
    """Classes whose log is due: given kinds, exact state, end date in range.

    The filter is on plain columns, so it reaches the Parquet scan.
    """
    lo, hi = date_range(from_date, until_date)
    return _attributes(
        classes.filter(
            F.col("kind").isin(list(kinds))
            & (F.col("aasm_state") == state)
            & F.col("finished_at").between(F.lit(lo), F.lit(hi))
        )
    )


def running_cohorts(classes: DataFrame, as_of, kinds=DUE_KINDS, states=RUNNING_STATES) -> DataFrame:
    """Classes of the given kinds and states that started by ``as_of``."""
    day = F.lit(_as_date(as_of))
    return _attributes(
        classes.filter(F.col("kind").isin(list(kinds)) & F.col("aasm_state").isin(list(states)) & (F.col("started_at") <= day))
    )


def _attributes(classes: DataFrame) -> DataFrame:
    return classes.select(
        F.col("id").alias("class_id"),
        "program_id",
        "user_id",
        "kind",
        "started_at",
        "finished_at",
    )


def class_enrolments(cohorts: DataFrame, orders: DataFrame, state=REGISTERED) -> DataFrame:
    """One row per due class and registered client, with class attributes.

    Only orders of due classes, the small side, are kept before repeated orders
    are removed.
    """
    registered = orders.filter(F.col("aasm_state") == state).select(F.col("group_class_id").alias("class_id"), "client_id")
    return registered.join(cohorts, "class_id").dropDuplicates(["class_id", "client_id"]).select(
        "class_id", "client_id", "program_id", "user_id", "started_at", "finished_at"
    )


def leave_extension(leaves: DataFrame) -> DataFrame:
    """Total leave days per class and client, and the extension in whole weeks.

    The sum comes before the floor, repeats and overlaps count, null dates add
    0 and inverted leaves subtract.
    """
    return (
        leaves.groupBy(F.col("group_class_id").alias("class_id"), "client_id")
        .agg(F.sum(F.coalesce(F.datediff("finish_date", "start_date"), F.lit(0))).cast("long").alias("leave_days"))
        .withColumn("extension_days", whole_weeks("leave_days"))
    )


def with_extension(enrolments: DataFrame, extension: DataFrame) -> DataFrame:
    """Enrolments with ``extension_days`` (0 without leave)."""
    return enrolments.join(
        extension.select("class_id", "client_id", "extension_days"), ["class_id", "client_id"], "left"
    ).withColumn("extension_days", F.coalesce("extension_days", F.lit(0)).cast("int"))


def enrolment_windows(enrolments_ext: DataFrame) -> DataFrame:
    """The date windows the log uses for each enrolment (upper bounds exclusive)."""
    return enrolments_ext.select(
        "class_id",
        "client_id",
        "started_at",
        "finished_at",
        "extension_days",
        F.date_sub("started_at", BASELINE_BEFORE).alias("baseline_from"),
        F.date_add("started_at", BASELINE_AFTER).alias("baseline_until"),
        F.date_add("finished_at", F.col("extension_days")).alias("daily_until"),
        F.col("finished_at").alias("document_until"),
    )


def touched_end_dates(windows: DataFrame, entries: DataFrame, since) -> DataFrame:
    """End dates with an enrolment that readings written or changed at or after
    ``since`` may affect, and the number of those readings.

    A reading affects an enrolment if its day lies in any of the windows; it
    counts once for each end date, in however many classes the client is.
    """
    moment = F.lit(str(since)).cast("timestamp_ntz")
    changed = entries.filter((F.col("created_at") >= moment) | (F.col("updated_at") >= moment))
    changed = changed.groupBy("client_id", "date").agg(F.count("*").alias("n"))
    day = F.col("date")
    inside = (
        ((day >= F.col("baseline_from")) & (day < F.col("baseline_until")))
        | ((day >= F.col("started_at")) & (day < F.greatest("daily_until", "document_until")))
    )
    return (
        changed.join(windows, "client_id")
        .filter(inside)
        .select("finished_at", "client_id", "date", "n")
        .distinct()
        .groupBy("finished_at")
        .agg(F.sum("n").alias("changed_readings"))
    )


BUCKET_DAYS = 7


def week_buckets(start: Column, end: Column) -> Column:
    """Week numbers (days since 1970-01-01 divided by 7) that the half-open
    span [start, end) touches; empty for an empty span."""
    first = F.floor(F.datediff(start, F.lit("1970-01-01")) / BUCKET_DAYS)
    last = F.floor((F.datediff(end, F.lit("1970-01-01")) - 1) / BUCKET_DAYS)
    return F.when(F.datediff(end, start) > 0, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))


def overlapping_spans(spans: DataFrame, keys: list[str], span_id: str, start: str, end: str) -> DataFrame:
    """Pairs (a, b) of spans with the same ``keys`` whose [start, end) share a
    day, as ``{span_id}_a < {span_id}_b`` with both spans' columns.

    An interval join: each span is listed under every week it touches and
    spans meet only inside a shared week, so the pairs formed grow with the
    overlapping pairs, not with the square of a key's spans (a heavy client
    with many classes or leaves stays linear).  A pair sharing several weeks
    is formed once per week and collapsed.
    """
    bucketed = spans.withColumn("_week", F.explode(week_buckets(F.col(start), F.col(end))))
    a = bucketed.select(*keys, "_week", *[F.col(c).alias(f"{c}_a") for c in (span_id, start, end)])
    b = bucketed.select(*keys, "_week", *[F.col(c).alias(f"{c}_b") for c in (span_id, start, end)])
    shares_day = (F.col(f"{start}_b") < F.col(f"{end}_a")) & (F.col(f"{start}_a") < F.col(f"{end}_b"))
    return (
        a.join(b, [*keys, "_week"])
        .filter((F.col(f"{span_id}_a") < F.col(f"{span_id}_b")) & shares_day)
        .drop("_week")
        .distinct()
    )


def overlapping_enrolments(classes: DataFrame, orders: DataFrame) -> DataFrame:
    """Clients registered in two classes whose [start, end) periods share days
    (an interval join bucketed by week, see ``overlapping_spans``)."""
    valid = classes.filter(
        F.col("started_at").isNotNull() & F.col("finished_at").isNotNull() & (F.col("started_at") < F.col("finished_at"))
    ).select(F.col("id").alias("class_id"), "started_at", "finished_at")
    regs = (
        orders.filter(F.col("aasm_state") == REGISTERED)
        .select(F.col("group_class_id").alias("class_id"), "client_id")
        .distinct()
        .join(valid, "class_id")
    )
    pairs = overlapping_spans(regs, ["client_id"], "class_id", "started_at", "finished_at")
    days = F.datediff(F.least("finished_at_a", "finished_at_b"), F.greatest("started_at_a", "started_at_b"))
    return pairs.select(
        "client_id",
        F.col("class_id_a").alias("class_a"),
        F.col("class_id_b").alias("class_b"),
        days.cast("int").alias("overlap_days"),
    )


def class_date_anomalies(classes: DataFrame, as_of) -> DataFrame:
    """Classes whose dates or state would give wrong or empty windows."""
    as_of = _as_date(as_of)
    issue = (
        F.when(F.col("started_at").isNull(), "no_start")
        .when(F.col("finished_at").isNull(), "no_end")
        .when(F.col("finished_at") <= F.col("started_at"), "inverted")
        .when((F.col("aasm_state") == DUE_STATE) & (F.col("finished_at") > F.lit(as_of)), "finished_in_future")
        .when(F.col("program_id").isNull() | F.col("user_id").isNull() | F.col("kind").isNull(), "missing_attribute")
    )
    return (
        classes.select(
            F.col("id").alias("class_id"), "aasm_state", "kind", "started_at", "finished_at", issue.alias("issue")
        )
        .filter(F.col("issue").isNotNull())
    )


def leave_anomalies(leaves: DataFrame, orders: DataFrame, classes: DataFrame) -> DataFrame:
    """Leave records that are open, inverted, repeated, overlapping or outside
    their class, with the first issue that applies."""
    keys = ["group_class_id", "client_id", "start_date", "finish_date"]
    counted = leaves.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    # Overlap: another row of the same class and client sharing a day of
    # [start, finish).  Distinct spans are numbered within their (class,
    # client) and paired by the week-bucketed interval join; a span stored
    # twice overlaps its own copy, which the 'duplicate' issue reports first.
    spans = counted.filter(
        F.col("start_date").isNotNull() & F.col("finish_date").isNotNull() & (F.col("finish_date") > F.col("start_date"))
    )
    by_date = Window.partitionBy("group_class_id", "client_id").orderBy("start_date", "finish_date")
    spans = spans.withColumn("_span", F.row_number().over(by_date))
    pairs = overlapping_spans(
        spans.select("group_class_id", "client_id", "_span", "start_date", "finish_date"),
        ["group_class_id", "client_id"],
        "_span",
        "start_date",
        "finish_date",
    )
    ends = [
        pairs.select(
            "group_class_id",
            "client_id",
            F.col(f"start_date_{side}").alias("start_date"),
            F.col(f"finish_date_{side}").alias("finish_date"),
        )
        for side in ("a", "b")
    ]
    overlapping = ends[0].unionByName(ends[1]).distinct().withColumn("overlaps", F.lit(True))
    registered = (
        orders.filter(F.col("aasm_state") == REGISTERED)
        .select("group_class_id", "client_id")
        .distinct()
        .withColumn("registered", F.lit(True))
    )
    cls = classes.select(
        F.col("id").alias("group_class_id"),
        F.col("started_at").alias("c_start"),
        F.col("finished_at").alias("c_end"),
        F.lit(True).alias("class_exists"),
    )
    flags = (
        counted.join(overlapping, keys, "left")
        .join(registered, ["group_class_id", "client_id"], "left")
        .join(cls, "group_class_id", "left")
    )
    issue = (
        F.when(F.col("start_date").isNull(), "no_start")
        .when(F.col("finish_date").isNull(), "open")
        .when(F.col("finish_date") < F.col("start_date"), "negative")
        .when(F.col("copies") > 1, "duplicate")
        .when(F.col("overlaps").isNotNull(), "overlap")
        .when(F.col("registered").isNull(), "no_registered_order")
        .when(
            F.col("class_exists").isNull()
            | (F.col("start_date") < F.col("c_start"))
            | ~(F.col("start_date") < F.col("c_end")),
            "outside_class",
        )
    )
    flagged = flags.select(*keys, "copies", issue.alias("issue")).filter(F.col("issue").isNotNull())
    # Restore repeats: each stored copy is one output row.
    return flagged.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(
        *keys, "issue"
    )
