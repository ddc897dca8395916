"""Interval overlaps for a heavy client, checked against brute force."""

import datetime as dt
import random

from cohortscope import schemas
from cohortscope.operators.cohorts import leave_anomalies, overlapping_enrolments

BASE = dt.date(2024, 1, 1)


def _classes(n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(1, n + 1):
        start = BASE + dt.timedelta(days=rnd.randrange(0, 400))
        rows.append((i, 1, 900, 0, "finished", start, start + dt.timedelta(days=rnd.choice([1, 7, 28, 56, 120]))))
    # odd rows: an inverted class, one without dates, one of zero length
    rows += [(n + 1, 1, 900, 0, "finished", BASE, BASE - dt.timedelta(days=3)),
             (n + 2, 1, 900, 0, "finished", None, None),
             (n + 3, 1, 900, 0, "finished", BASE, BASE)]
    return rows


def test_heavy_client_overlaps_match_brute_force(spark):
    classes = _classes(80, seed=7)
    # client 1000 is registered in every class, some orders repeated; client 5 in two
    orders = [(c[0], 1000, "registered") for c in classes] + [(3, 1000, "registered"), (1, 5, "registered"),
                                                               (2, 5, "registered"), (4, 5, "cancelled")]
    got = overlapping_enrolments(
        spark.createDataFrame(classes, schemas.CLASSES), spark.createDataFrame(orders, schemas.ORDERS)
    )
    valid = {c[0]: (c[5], c[6]) for c in classes if c[5] and c[6] and c[5] < c[6]}
    regs = {(cl, cid) for cl, cid, st in orders if st == "registered" and cl in valid}
    want = []
    for a_cl, a_client in regs:
        for b_cl, b_client in regs:
            if a_client == b_client and a_cl < b_cl:
                (sa, ea), (sb, eb) = valid[a_cl], valid[b_cl]
                days = (min(ea, eb) - max(sa, sb)).days
                if days > 0:
                    want.append((a_client, a_cl, b_cl, days))
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_leave_issues(spark):
    d = dt.date.fromisoformat
    classes = [(1, 1, 900, 0, "finished", d("2024-01-01"), d("2024-03-01"))]
    orders = [(1, 7, "registered"), (1, 8, "cancelled")]
    # made-up leave rows, one per issue, plus repeats
    leaves = [
        (1, 7, None, d("2024-01-10")),
        (1, 7, d("2024-01-10"), None),
        (1, 7, d("2024-01-20"), d("2024-01-15")),
        (1, 7, d("2024-02-01"), d("2024-02-05")),
        (1, 7, d("2024-02-01"), d("2024-02-05")),
        (1, 7, d("2024-02-03"), d("2024-02-10")),
        (1, 7, d("2024-01-02"), d("2024-01-04")),
        (1, 8, d("2024-01-05"), d("2024-01-06")),
        (1, 7, d("2023-12-20"), d("2023-12-22")),
        (2, 7, d("2024-01-05"), d("2024-01-06")),
    ]
    got = leave_anomalies(
        spark.createDataFrame(leaves, schemas.LEAVES),
        spark.createDataFrame(orders, schemas.ORDERS),
        spark.createDataFrame(classes, schemas.CLASSES),
    )
    issues = sorted((r.group_class_id, r.client_id, str(r.start_date), r.issue) for r in got.collect())
    assert issues == [
        (1, 7, "2023-12-20", "outside_class"),
        (1, 7, "2024-01-10", "open"),
        (1, 7, "2024-01-20", "negative"),
        (1, 7, "2024-02-01", "duplicate"),
        (1, 7, "2024-02-01", "duplicate"),
        (1, 7, "2024-02-03", "overlap"),
        (1, 7, "None", "no_start"),
        (1, 8, "2024-01-05", "no_registered_order"),
        (2, 7, "2024-01-05", "no_registered_order"),
    ]
