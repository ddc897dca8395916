"""Score groups, exact rounding and the components report."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest

from cohortscope.operators.quality import accepted
from cohortscope.operators.scores import score_components, so_score_rows, with_scores
from cohortscope.schemas import LOG_SCHEMA
from tests.compare import plan_text

DAY = dt.date(2024, 12, 10)
START = dt.date(2024, 12, 2)


def _row(key, value, doc=1, client=101, source=2):
    return (10, 1, START, dt.date(2025, 1, 27), key, client, 50, 9, DAY, value, source, doc, 900)


def _scores(spark, rows):
    df = spark.createDataFrame(rows, LOG_SCHEMA)
    return {(r.by_measurements, r.client_id): r.value for r in so_score_rows(df).collect()}


def _exact(limbs, weight):
    q = Decimal(100) * sum(Decimal(x) for x in limbs) / Decimal(weight)
    return str(q.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_rounding_is_exact(spark):
    rows = [
        _row("left_arm_muscle", "30.124999", doc=1), _row("weight", "100", doc=1),
        _row("left_arm_muscle", "30.125", doc=2), _row("weight", "100", doc=2),
        _row("left_arm_muscle", "-2.5", doc=3), _row("weight", "1000", doc=3),
        _row("right_leg_muscle", "2", doc=4), _row("weight", "50", doc=4),
        _row("left_arm_muscle", "1", doc=5), _row("weight", "3", doc=5),
    ]
    got = _scores(spark, rows)
    assert got == {(1, 101): "30.12", (2, 101): "30.13", (3, 101): "-0.25", (4, 101): "4.00", (5, 101): "33.33"}
    assert got[(5, 101)] == _exact(["1"], "3")


def test_groups_without_score(spark):
    rows = [
        _row("left_arm_muscle", "2", doc=1),  # no weight
        _row("weight", "80", doc=2),  # no limb
        _row("left_arm_muscle", "2", doc=3), _row("weight", "0", doc=3),  # zero weight
        _row("left_arm_muscle", "abc", doc=4), _row("weight", "80", doc=4),  # text limb
        _row("left_arm_muscle", "2", doc=5), _row("weight", "8O", doc=5),  # text weight
        _row("Left_arm_muscle", "2", doc=6), _row("weight", "80", doc=6),  # prefix is case-sensitive
    ]
    assert _scores(spark, rows) == {}


def test_weight_is_largest_and_limbs_sum(spark):
    rows = [
        _row("left_arm_muscle", "3.0"), _row("right_arm_muscle", "3.1"),
        _row("left_leg_muscle", "9.0"), _row("right_leg_muscle", "9.0"),
        _row("weight", "80.0"), _row("weight", "70.0"),
    ]
    assert _scores(spark, rows) == {(1, 101): "30.13"}


def test_components(spark):
    rows = [_row("left_arm_muscle", "3.0"), _row("right_arm_muscle", "3.5"), _row("weight", "80.0"),
            _row("weight", "80.0", doc=2)]
    df = spark.createDataFrame(rows, LOG_SCHEMA)
    got = {r.by_measurements: (r.limbs, str(r.limb_sum) if r.limb_sum is not None else None, str(r.weight), r.scored)
           for r in score_components(df).collect()}
    assert got == {
        1: (["left_arm_muscle", "right_arm_muscle"], "6.500000", "80.000000", True),
        2: ([], None, "80.000000", False),
    }


@pytest.mark.parametrize("limbs, weight", [(["12.34", "5.67"], "77.7"), (["0.1"], "0.3"), (["7"], "-9")])
def test_against_decimal_arithmetic(spark, limbs, weight):
    rows = [_row(f"left_{i}_muscle", v) for i, v in enumerate(limbs)] + [_row("weight", weight)]
    assert _scores(spark, rows) == {(1, 101): _exact(limbs, weight)}


def test_minimum_limb_count(spark):
    rows = [_row("left_arm_muscle", "3.0", doc=1), _row("weight", "80.0", doc=1)] + [
        _row(k, "3.0", doc=2) for k in ("left_arm_muscle", "right_arm_muscle", "left_leg_muscle", "right_leg_muscle")
    ] + [_row("weight", "80.0", doc=2)]
    df = spark.createDataFrame(rows, LOG_SCHEMA)
    assert {r.by_measurements for r in so_score_rows(df).collect()} == {1, 2}
    assert {r.by_measurements for r in so_score_rows(df, min_limbs=4).collect()} == {2}


def test_numbers_of_any_length_are_exact(spark):
    cases = [
        ("30.1234567", "80"), ("99999999999999", "0.000001"), ("1" * 20, "3"), ("0." + "1" * 30, "0." + "7" * 30),
        ("-0.0000000001", "50"), ("30\n", "80"), ("9" * 32, "0." + "0" * 29 + "1"), ("5", "0.00000000"),
    ]
    rows = [r for i, (limb, weight) in enumerate(cases) for r in (_row("left_arm_muscle", limb, i), _row("weight", weight, i))]
    found = _scores(spark, rows)
    assert {doc for doc, _ in found} == {0, 1, 2, 3, 4}
    assert [found[i, 101] for i in range(5)] == [
        "37.65", "9999999999999900000000.00", "370370370370370370366.67", "14.29", "0.00",
    ]
    parts = {r.by_measurements: r for r in score_components(spark.createDataFrame(rows, LOG_SCHEMA)).collect()}
    assert parts[0].limb_sum == Decimal("30.123457") and parts[0].weight == 80
    assert parts[1].limb_sum is None and parts[1].weight == Decimal("0.000001") and parts[1].scored
    assert parts[5].limb_sum is None and not parts[5].scored


def test_scores_join_the_log_in_one_sorted_pass(spark):
    held = _row("so_score", "3.75")
    rows = [_row("left_arm_muscle", "3.0"), _row("weight", "80.0"), _row("weight", "80.0"), _row("pulse", "70"), held]
    rows += [_row("left_arm_muscle", "3.0000001", doc=2), _row("weight", "80", doc=2)]
    valid = accepted(spark.createDataFrame(rows, LOG_SCHEMA).selectExpr("*", "CAST(NULL AS STRING) AS reason"))
    log = with_scores(valid)
    expected = {*rows, _row("so_score", "3.75", doc=2)}
    assert sorted(map(tuple, log.collect()), key=str) == sorted(expected, key=str)
    # a table of all rows in memory would grow with the rows of a task
    plan = plan_text(log)
    assert (plan.count("Exchange"), plan.count("Sort ["), plan.count("HashAggregate")) == (1, 1, 0)


def test_usual_groups_send_no_null_lists_to_python(spark):
    plan = plan_text(with_scores(spark.createDataFrame([_row("weight", "80")], LOG_SCHEMA)))
    sent = next(line for line in plan.splitlines() if "ArrowEvalPython" in line)
    assert sent.count("ELSE [] END") == 2
