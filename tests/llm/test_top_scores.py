import math
import random

import pytest
from pyspark.sql import functions as F

from cohortscope.llm.top_scores import top_scores


def plain(rows, k):
    """Every query against every other row, in whole numbers."""
    usable = [
        (i, [math.floor(256 * x) for x in v]) for i, v in rows
        if v and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for at, (query, q) in enumerate(usable):
        if query is None or query % 5:
            continue
        scores = [
            (-sum(a * b for a, b in zip(q, v)), i is None, i or 0)
            for other, (i, v) in enumerate(usable) if other != at and len(v) == len(q)
        ]
        out += [(query, rank, None if no_id else i, -s) for rank, (s, no_id, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


def search(spark, rows, **options):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = top_scores(vectors, F.col("vec_id") % 5 == 0, **options)
    return sorted(map(tuple, found.collect()), key=repr)


@pytest.mark.parametrize("slices", [1, 3, 8])
def test_odd_rows_match_a_plain_search(spark, slices):
    rng = random.Random(slices)
    rows = [(i, [rng.gauss(0, 0.4) for _ in range(8)]) for i in range(150)]
    rows += rows[:12] + [(200, rows[0][1]), (None, rows[5][1]), (None, rows[5][1]), (205, [0.0] * 8), (210, [-1.0] * 8)]
    rows += [(215, None), (220, []), (225, [math.nan] * 8), (230, [math.inf] + [0.0] * 7), (235, [None] + [1.0] * 7)]
    rows += [(240, [0.5, 0.25]), (241, [1.0, -1.0]), (245, [1.0]), (250, [2e6] * 8), (251, [-1e6, 2e6 + 1] * 4)]
    assert search(spark, rows, k=4, slices=slices, block_rows=40, block_queries=7) == plain(rows, 4)


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])], [(1, [1.0]), (2, [1.0])], [(0, [-1.0]), (5, [1.0]), (7, [2.0])]])
def test_few_rows(spark, rows):
    assert search(spark, rows) == plain(rows, 5)


def test_equal_vectors_rank_by_id(spark):
    rows = [(i, [0.5, 0.5]) for i in range(60)]
    assert search(spark, rows, k=3, block_rows=10) == plain(rows, 3)


def test_clashing_columns_are_ignored(spark):
    rows = [(0, [1.0], 5, 5), (1, [2.0], 5, 5)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, row int, score int")
    assert [tuple(r) for r in top_scores(vectors, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 256 * 512)]
