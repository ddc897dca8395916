"""Column expressions shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Device code of each provider name, matched exactly (case-sensitive,
# untrimmed); any other name is -1.
PROVIDER_CODES = {
    "fora": 0,
    "omron": 1,
    "InBody": 2,
    "FileUpload": 3,
    "AbdominalUltrasound": 4,
    "soft_bio": 5,
    "imedtac": 6,
    "TG3D": 7,
    "app": 8,
    "pro_web": 9,
    "accu": 10,
    "phalanx": 11,
    "tanita": 12,
    "manual": 13,
}

UNKNOWN_SOURCE = -1
NO_DOCUMENT = 0

# A decimal number as text: optional sign, digits, optional point and digits.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Values of usual size, up to 6 integer and 6 fractional digits: every sum,
# product and quotient of a score stays exact within Spark's integers.
SCORE_DECIMAL = "decimal(12,6)"
SCORE_DECIMAL_TEXT = r"^[+-]?[0-9]{1,6}(\.[0-9]{1,6})?\z"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def source_code(provider) -> Column:
    """Provider name to device code; unknown, miscased, empty or null give -1."""
    pairs = []
    for name, code in PROVIDER_CODES.items():
        pairs += [F.lit(name), F.lit(code)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col_(provider)), F.lit(UNKNOWN_SOURCE)).cast("int")


def reading_value(number_value, string_value) -> Column:
    """One text value per reading: the number with its one stored decimal,
    else the text; apostrophes removed, nothing trimmed."""
    return F.translate(F.coalesce(col_(number_value).cast("string"), col_(string_value)), "'", "")


def is_decimal_text(value) -> Column:
    return col_(value).rlike(DECIMAL_TEXT)


def iso_week(date) -> Column:
    """ISO-8601 week number (1 to 53), without the year."""
    return F.weekofyear(col_(date)).cast("int")


def class_day(date, started_at) -> Column:
    """Day of the class counted from 1 on the start date."""
    return (F.datediff(col_(date), col_(started_at)) + 1).cast("int")


def ends_with_any(key, suffixes) -> Column:
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | col_(key).endswith(s)
    return cond


def whole_weeks(days) -> Column:
    """7 * floor(days / 7), rounding toward minus infinity, as an int."""
    d = col_(days)
    return (d - F.pmod(d, F.lit(7))).cast("int")


def newest_first(created="created_at", updated="updated_at") -> list[Column]:
    """Recency order where a null timestamp counts as the latest."""
    return [F.col(created).desc_nulls_first(), F.col(updated).desc_nulls_first()]


def tie_breakers() -> list[Column]:
    """Deterministic order after recency: larger document, device, value."""
    return [F.col("by_measurements").desc(), F.col("source").desc(), F.col("value").desc()]


def hundredths_text(h) -> Column:
    """An integer count of hundredths written with exactly two decimals."""
    exact = col_(h).cast("decimal(38,0)") / F.lit(100).cast("decimal(3,0)")
    return exact.cast("decimal(38,2)").cast("string")
