"""Data that leaves the service: research releases and exports for clients.

All rows are made up for the tests.
"""

import hashlib
import hmac
import json
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortscope.operators.release import keyed_hash, research_release
from cohortscope.plans import jobs
from cohortscope.plans.pipeline import ClassLogRun
from cohortscope.plans.store import LogStore
from tests import golden

LOG_ROW = "class_id long, client_id long, program_id long, which_day int, key string, value string"


@pytest.mark.parametrize("secret", ["k", "ключ 鍵", "x" * 64, "long " * 40])
def test_keyed_hash_is_hmac(spark, secret):
    texts = ["1:101", "", "é"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", keyed_hash(secret, F.col("t"))).collect()
    assert dict(map(tuple, got)) == {t: hmac.new(secret.encode(), t.encode(), hashlib.sha256).hexdigest() for t in texts}


def test_release_needs_a_secret(spark):
    with pytest.raises(ValueError):
        research_release(spark.createDataFrame([], LOG_ROW), "")


def test_release_hides_clients_and_rare_metrics(spark):
    rows = [(1, c, 10, 3, "weight", "80.5") for c in (1, 2, 3)] + [
        (2, 1, 10, 0, "weight", "-81"),
        (2, 1, 10, 0, "weight", "-81"),  # equal rows stay
        (1, 1, 10, 3, "note", "80 kg"),  # text stays out and doesn't count
        (1, 1, 10, 3, "rare", "1"),
        (2, 1, 10, 4, "rare", "2"),  # a second row of the same client
        (1, 2, 10, 3, "rare", "3"),
        (3, 3, 11, 3, "weight", "70"),  # another programme
        (1, 1, 10, 3, "Weight", "80"),
    ]
    log = spark.createDataFrame(rows, LOG_ROW)
    got = research_release(log, "s", min_clients=3)
    assert got.columns == ["participant", "program_id", "which_day", "key", "value"]
    found = [tuple(r) for r in got.collect()]
    assert Counter(r[1:] for r in found) == Counter({(10, 3, "weight", "80.5"): 3, (10, 0, "weight", "-81"): 2})
    # one name for each class and client: client 1 has two
    assert len({r[0] for r in found}) == 4
    again = {tuple(r) for r in research_release(log, "s", min_clients=3).collect()}
    other = {r[0] for r in research_release(log, "t", min_clients=3).collect()}
    assert again == set(found) and not other & {r[0] for r in found}


def test_export_restores_every_row_of_the_clients(spark, tmp_path):
    sources, store = golden.sources(spark), LogStore(spark, str(tmp_path / "store"))
    lo, hi = "2025-01-20", "2025-01-27"
    assert jobs.client_data_export(sources, store, [101]).where("table_name = 'log'").count() == 0
    jobs.backfill_class_log(sources, store, lo, hi)
    jobs.write_weekly_results(store, lo, hi)
    got = jobs.client_data_export(sources, store, [101, 102, None, 102, 999]).collect()
    run = ClassLogRun(sources, lo, hi)
    tables = {
        "class_orders": sources.orders,
        "service_leaves": sources.leaves,
        "body_entries": sources.entries,
        "device_documents": sources.documents,
        "log": run.log_rows,
        "rejects": run.rejected,
        "weekly_results": store.weekly(),
    }
    plain = lambda v: v if v is None or isinstance(v, (int, Decimal)) else str(v)
    for name, table in tables.items():
        owner = "member_id" if name == "device_documents" else "client_id"
        want = Counter(
            (int(r[owner]), frozenset((c, plain(v)) for c, v in r.asDict().items()))
            for r in table.collect() if int(r[owner]) in (101, 102)
        )
        own = [r for r in got if r.table_name == name]
        restored = Counter((r.client_id, frozenset(json.loads(r.record, parse_float=Decimal).items())) for r in own)
        if name == "device_documents":
            assert {json.loads(r.record)["data"] for r in own} >= {'{"weight":79.4}'}
        assert want and restored == want, name
    assert {r.table_name for r in got} == set(tables)
