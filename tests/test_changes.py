"""Changes between numbers of any length, all made up."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from cohortscope.functions.changes import change, change_parts, mean_of_parts

LONG = "100000000000000000000000"


def test_changes_are_exact_and_rounded_once(spark):
    rows = [
        ("80.5", "81", Decimal("-0.500000")),
        (LONG[:-1] + "1", LONG, Decimal("1.000000")),
        ("0.00000049999999999999999999", "0", Decimal("0.000000")),
        ("0.0000005", "0", Decimal("0.000001")),
        ("-0.0000005", "+0", Decimal("-0.000001")),
        ("1" * 5000 + ".25", "1" * 5000, Decimal("0.250000")),
        (LONG, "1", None), ("999999999999", "-1", None), ("12 kg", "1", None), (None, "1", None), ("1", None, None),
    ]
    table = spark.createDataFrame([(i, a, b) for i, (a, b, _) in enumerate(rows)], "i int, after string, before string")
    found = {r.i: r.change for r in table.select("i", change("after", "before").alias("change")).collect()}
    assert found == {i: expected for i, (_, _, expected) in enumerate(rows)}


def test_means_come_from_exact_changes(spark):
    groups = {
        "cancel": [(LONG, "0"), ("0", LONG), ("0.1", "0.3"), ("0.3", "0.1")],
        "tiny": [("1." + "0" * 28 + "1", "1"), ("0", "0")],
        "large": [("9999999999999999999999", "0")] * 20,
        "mixed": [("1000000000000", "0"), ("0.5", "999999999999.25"), ("7", "2")],
        "huge": [("9" * 32, "-" + "9" * 31)] * 3,
        "signs": [("-0.5", "0"), ("0", "0.25"), ("2.5", "0.00000000000000000001")],
    }
    rows = [(name, a, b) for name, pairs in groups.items() for a, b in pairs]
    table = spark.createDataFrame(rows, "name string, after string, before string")
    table = table.select("name", change_parts("after", "before").alias("change"))
    found = {r.name: r.mean for r in table.groupBy("name").agg(mean_of_parts("change").alias("mean")).collect()}
    for name, pairs in groups.items():
        exact = sum(Fraction(a) - Fraction(b) for a, b in pairs) / len(pairs)
        assert abs(found[name] - float(exact)) <= 1e-15 * abs(float(exact)), name
    assert table.where(F.col("change").isNull()).count() == 0
