"""Approximate reports stay within their stated error of the exact answers."""

import math

import pytest

from cohortscope.plans import catalog
from tests.compare import duck

EXACT_QUANTILES = """
WITH v AS (
  SELECT key, CAST(number_value AS DOUBLE) AS x FROM body_entries
  WHERE number_value IS NOT NULL AND NOT ends_with(key, 'min') AND NOT ends_with(key, 'max')
), r AS (
  SELECT key, x, ROW_NUMBER() OVER (PARTITION BY key ORDER BY x) AS rn, COUNT(*) OVER (PARTITION BY key) AS n FROM v
)
SELECT key, n,
  MIN(x) FILTER (WHERE rn >= CEIL(0.1 * n)) AS p10,
  MIN(x) FILTER (WHERE rn >= CEIL(0.5 * n)) AS p50,
  MIN(x) FILTER (WHERE rn >= CEIL(0.9 * n)) AS p90
FROM r GROUP BY key, n
"""

EXACT_WEEKLY = """
SELECT CAST(yearweek(date) // 100 AS INTEGER) AS iso_year, CAST(weekofyear(date) AS INTEGER) AS iso_week,
       CAST(COALESCE(source, -1) AS INTEGER) AS source, COUNT(*) AS readings, COUNT(DISTINCT client_id) AS clients
FROM body_entries GROUP BY ALL
"""


def _close(got, want, rel, zero_abs=None):
    if want == 0 and zero_abs is not None:
        return abs(got) <= zero_abs
    return math.isclose(got, want, rel_tol=rel, abs_tol=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_quantiles_within_two_percent(spark, data_dir, folder):
    root = data_dir / folder
    got = {r.key: r for r in catalog.approx_metric_quantiles(spark, str(root)).collect()}
    want = {r[0]: r for r in duck(root).sql(EXACT_QUANTILES).fetchall()}
    assert got.keys() == want.keys()
    for key, (_, n, p10, p50, p90) in want.items():
        g = got[key]
        assert g.n == n
        for q, exact in (("p10", p10), ("p50", p50), ("p90", p90)):
            assert _close(getattr(g, q), exact, 0.02, zero_abs=0.05), (key, q, getattr(g, q), exact)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_weekly_clients_within_five_percent(spark, data_dir, folder):
    root = data_dir / folder
    got = {(r.iso_year, r.iso_week, r.source): r for r in catalog.approx_active_clients_weekly(spark, str(root)).collect()}
    want = {(r[0], r[1], r[2]): r for r in duck(root).sql(EXACT_WEEKLY).fetchall()}
    assert got.keys() == want.keys()
    for k, (_, _, _, readings, clients) in want.items():
        assert got[k].readings == readings
        assert _close(got[k].clients_estimate, clients, 0.05), (k, got[k].clients_estimate, clients)
