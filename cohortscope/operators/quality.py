"""Validation against the stored table's rules, de-duplication and set
differences with a stored log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.schemas import KEY_MAX_LENGTH, LOG_COLUMNS, MEASUREMENT_GROUP, VALUE_MAX_LENGTH, WITHIN_GROUP

SCORE_TEXT = r"^-?[0-9]+\.[0-9]{2}\z"


def _any_null(cols=LOG_COLUMNS) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def reject_reason(bad_json: Column | None = None) -> Column:
    """First broken rule of a candidate row, or null when it is valid.
    Lengths are in Unicode code points."""
    reason = F.when(bad_json, F.lit("bad_json")) if bad_json is not None else None
    checks = [
        (_any_null(), "null_column"),
        (F.length("key") > KEY_MAX_LENGTH, "key_too_long"),
        (F.length("value") > VALUE_MAX_LENGTH, "value_too_long"),
    ]
    for cond, name in checks:
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    return reason


def with_reason(candidates: DataFrame) -> DataFrame:
    """Candidates (baseline, daily and recovered rows, ``bad_json`` set on
    recovered ones) with their reject ``reason``."""
    bad = F.coalesce(F.col("bad_json"), F.lit(False)) if "bad_json" in candidates.columns else None
    return candidates.withColumn("reason", reject_reason(bad))


def rejected(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull()).select(*LOG_COLUMNS, "reason")


def accepted(checked: DataFrame) -> DataFrame:
    """Valid candidates, exact duplicates over the 13 columns collapsed.

    The rows are dealt out and sorted by measurement group once.  Duplicates then
    lie side by side, and later steps on these groups need no other shuffle or
    sort, nor a table of all rows in memory.
    """
    valid = checked.filter(F.col("reason").isNull()).select(*LOG_COLUMNS).repartition(*MEASUREMENT_GROUP)
    copies = Window.partitionBy(*MEASUREMENT_GROUP, *WITHIN_GROUP).orderBy("value")
    return valid.withColumn("_copy", F.row_number().over(copies)).filter(F.col("_copy") == 1).drop("_copy")


def new_log_rows(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct rows not yet held by the stored log, compared on all columns; a
    row with a null is always new.

    Both are dealt out and sorted together once, stored rows first, so neither
    is held in a table of its own."""
    held = stored.select(*LOG_COLUMNS, F.lit(False).alias("_new")).filter(~_any_null())
    both = rows.select(*LOG_COLUMNS, F.lit(True).alias("_new")).unionByName(held).repartition(*LOG_COLUMNS)
    copies = Window.partitionBy(*LOG_COLUMNS).orderBy("_new")
    first = both.withColumn("_copy", F.row_number().over(copies)).filter(F.col("_copy") == 1)
    return first.filter("_new").select(*LOG_COLUMNS)


def log_drift(stored: DataFrame, fresh: DataFrame, lo, hi) -> DataFrame:
    """Rows only in the fresh computation ('new') or only in the stored rows of
    the same end dates ('stale').

    Both are read once and meet in one grouping, which also matches nulls: stored
    rows may hold them after manual edits."""
    old = stored.filter(F.col("finished_at").between(F.lit(lo), F.lit(hi))).select(*LOG_COLUMNS, F.lit("stale").alias("side"))
    both = old.unionByName(fresh.select(*LOG_COLUMNS, F.lit("new").alias("side"))).repartition(*LOG_COLUMNS)
    copies = Window.partitionBy(*LOG_COLUMNS).orderBy("side")
    whole = copies.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    compared = both.select(
        "*", F.row_number().over(copies).alias("_copy"), (F.first("side").over(whole) != F.last("side").over(whole)).alias("_in_both")
    )
    return compared.filter((F.col("_copy") == 1) & ~F.col("_in_both")).select(*LOG_COLUMNS, "side")


def stored_log_audit(stored: DataFrame) -> DataFrame:
    """Stored rows that break a rule of the table, each copy listed.

    Copies are found side by side in sorted rows, not in a table of all rows."""
    copies = Window.partitionBy(*LOG_COLUMNS)
    counted = stored.select(*LOG_COLUMNS).repartition(*LOG_COLUMNS).withColumn("copies", F.count(F.lit(1)).over(copies))
    issue = (
        F.when(_any_null(), "null_column")
        .when(F.length("key") > KEY_MAX_LENGTH, "key_too_long")
        .when(F.length("value") > VALUE_MAX_LENGTH, "value_too_long")
        .when(F.col("copies") > 1, "duplicate")
        .when((F.col("key") == "so_score") & ~F.col("value").rlike(SCORE_TEXT), "bad_score")
    )
    return counted.withColumn("issue", issue).filter(F.col("issue").isNotNull()).select(*LOG_COLUMNS, "issue")
