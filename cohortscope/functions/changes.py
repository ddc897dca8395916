"""Exact differences between numbers that are stored as text.

Numbers of the usual size are subtracted in the JVM.  Only those with more
digits go to Python, which has no limit on them.
"""

from __future__ import annotations

import sys
from decimal import ROUND_HALF_UP, Context, Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortscope.functions.values import DECIMAL_TEXT

SHORT_TEXT = r"^[+-]?[0-9]{1,12}(\.[0-9]{1,10})?\z"
SHORT_DECIMAL = "decimal(22,10)"


def exact_difference(after: str, before: str, places: int) -> str:
    """``after - before`` with so many decimals, rounded half away from zero once."""
    exact = Context(prec=len(after) + len(before) + places, rounding=ROUND_HALF_UP)
    found = exact.subtract(exact.create_decimal(after), exact.create_decimal(before))
    return format(found.quantize(Decimal(1).scaleb(-places), context=exact), "f")


# Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _parts(after: Column, before: Column, places: int) -> tuple[Column, Column]:
    """The difference of two short numbers as a decimal, and of others as text;
    null if either is no number."""

    @F.pandas_udf("string")
    def difference(one: pd.Series, other: pd.Series) -> pd.Series:
        pairs = zip(one, other)
        return pd.Series([None if a is None or b is None else exact_difference(a, b, places) for a, b in pairs], dtype=object)

    numbers = after.rlike(DECIMAL_TEXT) & before.rlike(DECIMAL_TEXT)
    short = after.rlike(SHORT_TEXT) & before.rlike(SHORT_TEXT)
    long = numbers & ~short
    usual = F.when(short, after.try_cast(SHORT_DECIMAL) - before.try_cast(SHORT_DECIMAL))
    return usual, difference(F.when(long, after), F.when(long, before))


def change(after: str, before: str) -> Column:
    """``after - before`` as decimal(18,6), exact before one rounding half away
    from zero; null if either is no decimal number or the result is too large."""
    usual, long = _parts(F.col(after), F.col(before), 6)
    return F.coalesce(usual.try_cast("decimal(18,6)"), long.try_cast("decimal(18,6)"))


def change_parts(after: str, before: str) -> Column:
    """``after - before`` for numbers of up to 32 characters, without any
    rounding, as a struct of a ``whole`` part and a ``rest`` of up to 30 decimals.
    Both have the sign of the change, so they can be summed apart; null if
    either is no decimal number."""
    usual, long = _parts(F.col(after), F.col(before), 30)
    sign = F.when(long.startswith("-"), "-0.").otherwise("0.")
    whole = F.substring_index(long, ".", 1).cast("decimal(33,0)")
    rest = F.concat(sign, F.substring_index(long, ".", -1)).cast("decimal(30,30)")
    floor = F.when(usual < 0, F.ceil(usual)).otherwise(F.floor(usual))
    both = F.struct(
        F.coalesce(floor.cast("decimal(33,0)"), whole).alias("whole"),
        F.coalesce((usual - floor).cast("decimal(30,30)"), rest).alias("rest"),
    )
    return F.when(both["whole"].isNotNull(), both)


def mean_of_parts(parts: str) -> Column:
    """The mean of changes from ``change_parts``, exact up to one last division."""
    whole, rest = F.try_sum(F.col(parts)["whole"]), F.sum(F.col(parts)["rest"])
    # of small sums no digit is lost; of large ones the rest is far below a double's last digit
    small = F.abs(whole) < 1_000_000
    total = F.when(small, (F.when(small, whole).try_cast("decimal(7,0)") + rest).cast("double")).otherwise(
        F.coalesce(whole.cast("double"), F.sum(F.col(parts)["whole"].cast("double"))) + rest.cast("double")
    )
    return total / F.count(parts)
