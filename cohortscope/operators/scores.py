"""Derived score: limb muscle as a percentage of weight.

Per measurement group of log rows (same class, client, week, date, device and
document) the score is ``round(100 * sum(limb muscle) / max(weight), 2)``.
The rounding is exact, half away from zero: limbs and weight of usual size are
read as DECIMAL(12,6) and the score in hundredths is an integral division

    (20000 * |L| + |W|) div (2 * |W|)

with the sign of L / W, so no intermediate quotient is ever rounded.  Groups
with a longer number are rare; they are computed with Python's fractions.

A group needs at least ``min_limbs`` limb readings (default 1: any limbs
present are summed; 4 asks for both arms and both legs).
"""

from __future__ import annotations

import re
import sys
from fractions import Fraction

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscope.functions.values import DECIMAL_TEXT, SCORE_DECIMAL, SCORE_DECIMAL_TEXT, hundredths_text
from cohortscope.schemas import LOG_COLUMNS, MEASUREMENT_GROUP, VALUE_MAX_LENGTH, WITHIN_GROUP

SCORE_KEY = "so_score"
LIMB_PREFIXES = ("left", "right")
LIMB_SUFFIX = "muscle"
WEIGHT_KEY = "weight"


def is_limb(key="key", prefixes=LIMB_PREFIXES, suffix=LIMB_SUFFIX) -> Column:
    k = F.col(key)
    starts = F.lit(False)
    for p in prefixes:
        starts = starts | k.startswith(p)
    return starts & k.endswith(suffix)


def _component_aggregates() -> dict[str, Column]:
    """Per-group aggregates (usable with ``agg`` or ``over``) on the columns
    that ``_flag`` adds."""
    limb, weight, numeric, number = (F.col(c) for c in ("_limb", "_weight", "_numeric", "_number"))
    long = numeric & number.isNull()
    return {
        "limb_rows": F.count(F.when(limb, 1)),
        "weight_rows": F.count(F.when(weight, 1)),
        "bad_limbs": F.count(F.when(limb & ~numeric, 1)),
        "bad_weights": F.count(F.when(weight & ~numeric, 1)),
        "out_of_range": F.count(F.when(long, 1)),
        "limb_sum": F.sum(F.when(limb, number)),
        "weight": F.max(F.when(weight, number)),
        "long_limbs": F.collect_list(F.when(limb & long, F.col("value"))),
        "long_weights": F.collect_list(F.when(weight & long, F.col("value"))),
    }


def _limb_names() -> Column:
    return F.collect_set(F.when(F.col("_limb"), F.col("key")))


_PLAIN_NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def rounded_text(number: Fraction, places: int) -> str:
    """A fraction with a fixed number of decimals, rounded half away from zero."""
    scaled = abs(number) * 10**places
    digits = str((2 * scaled.numerator + scaled.denominator) // (2 * scaled.denominator)).rjust(places + 1, "0")
    sign = "-" if number < 0 and digits.strip("0") else ""
    return f"{sign}{digits[:-places]}.{digits[-places:]}"


def exact_components(limbs: list[str], weights: list[str]) -> tuple[str | None, str | None, str | None]:
    """Limb sum, largest weight and score of a group, for numbers of any length."""

    def numbers(values):
        return [Fraction(v) for v in values] if all(map(_PLAIN_NUMBER.fullmatch, values)) else []

    limb, weight = numbers(limbs), numbers(weights)
    score = rounded_text(100 * sum(limb) / max(weight), 2) if limb and weight and max(weight) else None
    return (
        rounded_text(sum(limb), 6) if limb else None,
        rounded_text(max(weight), 6) if weight else None,
        score if score and len(score) <= VALUE_MAX_LENGTH else None,
    )


_EXACT = ["limb_sum", "weight", "score"]


def _exact_batch(limbs: pa.Array, weights: pa.Array) -> pa.Array:
    kind = pa.struct([(name, pa.string()) for name in _EXACT])
    if not len(limbs.flatten()) + len(weights.flatten()):  # nearly always
        return pa.nulls(len(limbs), kind)
    pairs = zip(limbs.to_pylist(), weights.to_pylist())
    return pa.array([dict(zip(_EXACT, exact_components(a, b))) if a or b else None for a, b in pairs], kind)


# Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_exact_udf = F.arrow_udf(_exact_batch, T.StructType([T.StructField(name, T.StringType()) for name in _EXACT]))


def _with_exact(groups: DataFrame) -> DataFrame:
    """Adds ``_exact`` to groups with a number beyond the usual size, else nulls.
    Only the long numbers and the result for the others go to Python; for the
    usual groups empty lists do, since writing null lists takes time that grows with
    the square of a batch."""

    def numbers(long: str, others: str) -> Column:
        found = F.array_compact(F.array_append(long, F.col(others).cast("string")))
        return F.when(F.col("out_of_range") > 0, found).otherwise(F.array().cast("array<string>"))

    return groups.withColumn("_exact", _exact_udf(numbers("long_limbs", "limb_sum"), numbers("long_weights", "weight")))


def _flag(rows: DataFrame, prefixes=LIMB_PREFIXES) -> DataFrame:
    """Marks limbs and weights and reads their values: ``_numeric`` for any decimal
    number, ``_number`` for one of usual size.  Both are null on other rows."""
    part, value = F.col("_limb") | F.col("_weight"), F.col("value")
    return (
        rows.withColumn("_limb", is_limb(prefixes=prefixes))
        .withColumn("_weight", F.col("key") == WEIGHT_KEY)
        .withColumn("_numeric", F.when(part, value.rlike(DECIMAL_TEXT)))
        .withColumn("_number", F.when(part & value.rlike(SCORE_DECIMAL_TEXT), value.try_cast(SCORE_DECIMAL)))
    )


def _components(rows: DataFrame, prefixes=LIMB_PREFIXES) -> DataFrame:
    flagged = _flag(rows, prefixes).filter(F.col("_limb") | F.col("_weight"))
    aggs = {**_component_aggregates(), "limb_names": F.array_sort(_limb_names())}
    return _with_exact(flagged.groupBy(*MEASUREMENT_GROUP).agg(*[a.alias(n) for n, a in aggs.items()]))


def _scorable(min_limbs: int = 1) -> Column:
    """Whether a group has a score; ``limb_names`` is only needed for more than one limb."""
    enough = F.size("limb_names") >= min_limbs if min_limbs > 1 else F.col("limb_rows") > 0
    return (
        enough
        & (F.col("weight_rows") > 0)
        & (F.col("bad_limbs") == 0)
        & (F.col("bad_weights") == 0)
        & F.when(F.col("out_of_range") > 0, F.col("_exact.score").isNotNull()).otherwise(F.col("weight") != 0)
    )


def _hundredths() -> Column:
    magnitude = F.expr(
        "(cast(abs(limb_sum) as decimal(38,6)) * 20000 + abs(weight)) div (abs(weight) * 2)"
    )
    negative = (F.col("limb_sum") < 0) != (F.col("weight") < 0)
    return F.when(negative & (F.col("limb_sum") != 0), -magnitude).otherwise(magnitude)


def _score_text() -> Column:
    return F.when(F.col("out_of_range") > 0, F.col("_exact.score")).otherwise(hundredths_text(_hundredths()))


def _score_columns() -> list[Column]:
    """The 13 log columns of a group's score row."""
    return [
        F.lit(SCORE_KEY).alias("key")
        if c == "key"
        else _score_text().alias("value")
        if c == "value"
        else (F.datediff("date", "started_at") + 1).cast("int").alias("which_day")
        if c == "which_day"
        else F.col(c)
        for c in LOG_COLUMNS
    ]


def so_score_rows(rows: DataFrame, prefixes=LIMB_PREFIXES, min_limbs: int = 1) -> DataFrame:
    """One score row per measurement group that has a limb and a weight, all
    of them decimal numbers, and a non-zero weight."""
    return _components(rows, prefixes).filter(_scorable(min_limbs)).select(*_score_columns())


def with_scores(accepted: DataFrame, prefixes=LIMB_PREFIXES, min_limbs: int = 1) -> DataFrame:
    """Accepted rows plus their score rows, in one pass.

    ``accepted`` must be distinct.  If it comes from ``quality.accepted``, dealt
    out and sorted by measurement group, the group aggregates are one window over
    it without another shuffle or sort, and the first row of each scorable group
    also emits the score row.  A row that equals the score gives way to it, which
    keeps the output distinct.
    """
    first = Window.partitionBy(*MEASUREMENT_GROUP).orderBy(*WITHIN_GROUP)
    whole = first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    aggs = _component_aggregates() | ({"limb_names": _limb_names()} if min_limbs > 1 else {})
    grouped = _with_exact(
        _flag(accepted, prefixes).select(
            *LOG_COLUMNS,
            *[agg.over(whole).alias(name) for name, agg in aggs.items()],
            (F.row_number().over(first) == 1).alias("_first"),
        )
    )
    own = F.struct(*LOG_COLUMNS)
    scored = grouped.withColumn("_score", F.when(F.coalesce(_scorable(min_limbs), F.lit(False)), F.struct(*_score_columns())))
    kept = F.when(own.eqNullSafe(F.col("_score")), F.array()).otherwise(F.array(own))
    added = F.when(F.col("_first") & F.col("_score").isNotNull(), F.array("_score")).otherwise(F.array())
    return scored.select(F.explode(F.concat(kept, added)).alias("_r")).select("_r.*")


def score_components(rows: DataFrame, prefixes=LIMB_PREFIXES, min_limbs: int = 1) -> DataFrame:
    """The inputs behind each score group: which limbs, their exact sum, the
    weight, and whether the group is scored."""
    comp = _components(rows, prefixes)
    either = lambda name: F.when(F.col("out_of_range") > 0, F.col(f"_exact.{name}")).otherwise(F.col(name).cast("string"))
    return comp.select(
        "class_id",
        "client_id",
        "week",
        "date",
        "source",
        "by_measurements",
        F.col("limb_names").alias("limbs"),
        F.when((F.col("limb_rows") > 0) & (F.col("bad_limbs") == 0), either("limb_sum"))
        .try_cast("decimal(18,6)")
        .alias("limb_sum"),
        F.when((F.col("weight_rows") > 0) & (F.col("bad_weights") == 0), either("weight"))
        .try_cast("decimal(18,6)")
        .alias("weight"),
        F.coalesce(_scorable(min_limbs), F.lit(False)).alias("scored"),
    )
