"""A small hand-made set of source rows with the class log they must give.

All rows are made up for the tests.  The run date is 2025-01-27; class 1
spans the ISO year boundary, class 5 starts in ISO week 1.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cohortscope import schemas
from cohortscope.sources.tables import Sources

D = dt.date.fromisoformat


def T(s):
    return dt.datetime.fromisoformat(s) if s else None


RUN_DATE = D("2025-01-27")

CLASSES = [
    # id, program, user, kind, state, start, end
    (1, 10, 900, 0, "finished", D("2024-12-02"), D("2025-01-27")),
    (2, 10, 900, 1, "finished", D("2024-12-02"), D("2025-01-27")),  # wrong kind
    (3, 10, 900, 0, "ongoing", D("2024-12-02"), D("2025-01-27")),  # wrong state
    (4, 10, 900, 0, "finished", D("2024-12-02"), D("2025-01-20")),  # other end date
    (5, 11, 901, 2, "finished", D("2024-12-30"), D("2025-01-27")),
]

ORDERS = [
    (1, 101, "registered"),
    (1, 102, "registered"),
    (1, 102, "registered"),  # repeated order
    (1, 103, "cancelled"),
    (2, 101, "registered"),
    (3, 101, "registered"),
    (4, 101, "registered"),
    (5, 104, "registered"),
]

LEAVES = [
    (1, 101, D("2024-12-09"), D("2024-12-15")),  # 6 days floor to 0
    (1, 102, D("2024-12-09"), D("2024-12-13")),  # 4 days
    (1, 102, D("2024-12-16"), D("2024-12-21")),  # 5 more: 9 floors to 7
    (1, 102, D("2024-12-23"), None),  # open leave counts 0
]


def _e(client, date, key, num, text, source, doc, created, updated):
    return (
        client,
        D(date),
        key,
        Decimal(num) if num is not None else None,
        text,
        source,
        doc,
        T(created),
        T(updated),
    )


ENTRIES = [
    _e(101, "2024-11-24", "waist", "90.0", None, 8, None, "2024-11-24 08:00", "2024-11-24 08:00"),
    _e(101, "2024-11-25", "hip", "99.0", None, 8, None, "2024-11-25 08:00", "2024-11-25 08:00"),
    _e(101, "2024-12-01", "weight", "81.0", None, 8, None, "2024-12-01 08:00", "2024-12-01 08:00"),
    _e(101, "2024-12-03", "weight", "80.5", "ignored", 8, None, "2024-12-03 08:00", "2024-12-03 08:00"),
    _e(101, "2024-12-05", "waist", "89.0", None, 8, None, "2024-12-05 08:00", "2024-12-05 08:00"),
    _e(101, "2024-12-10", "weight", "80.4", None, 1, None, "2024-12-10 07:00", "2024-12-10 23:00"),
    _e(101, "2024-12-10", "weight", "80.0", None, 2, 501, "2024-12-10 08:00", "2024-12-10 08:00"),
    _e(101, "2024-12-10", "weight", None, None, 8, None, "2024-12-10 09:00", "2024-12-10 09:00"),
    _e(101, "2024-12-10", "left_arm_muscle", "3.0", None, 2, 501, "2024-12-10 08:00", "2024-12-10 08:00"),
    _e(101, "2024-12-10", "right_arm_muscle", "3.1", None, 2, 501, "2024-12-10 08:00", "2024-12-10 08:00"),
    _e(101, "2024-12-10", "left_leg_muscle", "9.0", None, 2, 501, "2024-12-10 08:00", "2024-12-10 08:00"),
    _e(101, "2024-12-10", "right_leg_muscle", "9.0", None, 2, 501, "2024-12-10 08:00", "2024-12-10 08:00"),
    _e(101, "2024-12-10", "weight_max", "85.0", None, 2, 501, "2024-12-10 08:00", "2024-12-10 08:00"),
    _e(101, "2024-12-10", "albumin", "4.2", None, 8, None, "2024-12-10 08:00", "2024-12-10 08:00"),
    _e(101, "2024-12-12", "weight", "79.9", None, 8, None, "2024-12-12 08:00", "2024-12-12 08:00"),
    _e(101, "2024-12-12", "weight", "79.6", None, 8, None, "2024-12-12 08:00", "2024-12-12 09:00"),
    _e(101, "2024-12-30", "note", None, "it's ok", None, None, "2024-12-30 08:00", "2024-12-30 08:00"),
    _e(101, "2025-01-26", "weight", "76.0", None, 8, None, "2025-01-26 08:00", "2025-01-26 08:00"),
    _e(101, "2025-01-27", "weight", "75.9", None, 8, None, "2025-01-27 08:00", "2025-01-27 08:00"),
    _e(102, "2024-12-02", "weight", "60.0", None, 8, None, None, None),
    _e(102, "2024-12-02", "weight", "61.0", None, 8, None, "2024-12-02 08:00", "2024-12-02 08:00"),
    _e(102, "2024-12-11", "note", None, "abcdefghijklmnopqrstuvwxyz0123456", 8, None, "2024-12-11 08:00", "2024-12-11 08:00"),
    _e(102, "2025-02-02", "weight", "57.0", None, 8, None, "2025-02-02 08:00", "2025-02-02 08:00"),
    _e(102, "2025-02-03", "weight", "56.9", None, 8, None, "2025-02-03 08:00", "2025-02-03 08:00"),
    _e(103, "2024-12-10", "weight", "70.0", None, 8, None, "2024-12-10 08:00", "2024-12-10 08:00"),
    _e(104, "2024-12-28", "weight", "50.0", None, 2, 601, "2024-12-28 08:00", "2024-12-28 08:00"),
    _e(104, "2024-12-28", "left_arm_muscle", "2.0", None, 2, 601, "2024-12-28 08:00", "2024-12-28 08:00"),
]

DOCUMENTS = [
    (501, 101, D("2024-12-10"), "InBody", '{"weight":80.0,"bmi":26.1}'),  # linked
    (502, 101, D("2024-12-17"), "tanita", '{"weight":79.5,"left_leg_muscle":9.1,"weight_max":85}'),
    (503, 101, D("2024-12-18"), "FileUpload", '{"weight":79.4}'),  # skipped provider
    (504, 101, D("2024-12-19"), None, '{"weight":79.3}'),  # null provider
    (505, 102, D("2025-01-28"), "omron", '{"weight":57.5}'),  # orphans ignore leave
    (506, 104, D("2025-01-06"), "inbody", '{"time":"08:30:00","weight":0,"left_arm_muscle":2.5,"memo":null}'),
    (507, 104, D("2025-01-07"), "app", "{}"),
]

# class, client, key, week, which_day, date, value, source, document
EXPECTED_LOG = [
    (1, 101, "hip", 48, 0, "2024-11-25", "99.0", 8, 0),
    (1, 101, "weight", 48, 0, "2024-12-01", "81.0", 8, 0),
    (1, 102, "weight", 48, 0, "2024-12-02", "60.0", 8, 0),
    (5, 104, "weight", 0, 0, "2024-12-28", "50.0", 2, 601),
    (5, 104, "left_arm_muscle", 0, 0, "2024-12-28", "2.0", 2, 601),
    (1, 101, "weight", 49, 2, "2024-12-03", "80.5", 8, 0),
    (1, 101, "waist", 49, 4, "2024-12-05", "89.0", 8, 0),
    (1, 101, "weight", 50, 9, "2024-12-10", "80.0", 2, 501),
    (1, 101, "left_arm_muscle", 50, 9, "2024-12-10", "3.0", 2, 501),
    (1, 101, "right_arm_muscle", 50, 9, "2024-12-10", "3.1", 2, 501),
    (1, 101, "left_leg_muscle", 50, 9, "2024-12-10", "9.0", 2, 501),
    (1, 101, "right_leg_muscle", 50, 9, "2024-12-10", "9.0", 2, 501),
    (1, 101, "weight", 50, 11, "2024-12-12", "79.6", 8, 0),
    (1, 101, "note", 1, 29, "2024-12-30", "its ok", -1, 0),
    (1, 101, "weight", 4, 56, "2025-01-26", "76.0", 8, 0),
    (1, 102, "weight", 49, 1, "2024-12-02", "60.0", 8, 0),
    (1, 102, "weight", 5, 63, "2025-02-02", "57.0", 8, 0),
    (1, 101, "weight", 51, 16, "2024-12-17", "79.5", 12, 502),
    (1, 101, "left_leg_muscle", 51, 16, "2024-12-17", "9.1", 12, 502),
    (1, 101, "weight_max", 51, 16, "2024-12-17", "85", 12, 502),
    (5, 104, "time", 2, 8, "2025-01-06", "08:30:00", -1, 506),
    (5, 104, "weight", 2, 8, "2025-01-06", "0", -1, 506),
    (5, 104, "left_arm_muscle", 2, 8, "2025-01-06", "2.5", -1, 506),
    (1, 101, "so_score", 50, 9, "2024-12-10", "30.13", 2, 501),
    (1, 101, "so_score", 51, 16, "2024-12-17", "11.45", 12, 502),
    (5, 104, "so_score", 0, -1, "2024-12-28", "4.00", 2, 601),
]


def sources(spark) -> Sources:
    return Sources(
        classes=spark.createDataFrame(CLASSES, schemas.CLASSES),
        orders=spark.createDataFrame(ORDERS, schemas.ORDERS),
        leaves=spark.createDataFrame(LEAVES, schemas.LEAVES),
        entries=spark.createDataFrame(ENTRIES, schemas.ENTRIES),
        documents=spark.createDataFrame(DOCUMENTS, schemas.DOCUMENTS),
    )


def log_tuples(df):
    return sorted(
        (
            r.class_id,
            r.client_id,
            r.key,
            r.week,
            r.which_day,
            r.date.isoformat(),
            r.value,
            r.source,
            r.by_measurements,
        )
        for r in df.collect()
    )
