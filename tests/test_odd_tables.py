"""The log over the tables with nulls, repeats and repeated keys keeps its rules."""

from pyspark.sql import functions as F

from cohortscope.plans import catalog
from cohortscope.schemas import LOG_COLUMNS


def test_log_rules_hold_on_odd_tables(spark, data_dir):
    run = catalog.whole_run(spark, str(data_dir / "odd"))
    log = run.log_rows
    rows = log.count()
    assert rows > 0
    assert log.distinct().count() == rows
    nulls = F.lit(False)
    for c in LOG_COLUMNS:
        nulls = nulls | F.col(c).isNull()
    assert log.filter(nulls).count() == 0
    assert log.filter((F.length("key") > 64) | (F.length("value") > 32)).count() == 0
    reasons = {r[0] for r in run.rejected.select("reason").distinct().collect()}
    assert reasons <= {"bad_json", "null_column", "key_too_long", "value_too_long"}
    bad = run.recovered.filter("bad_json")
    assert bad.filter(F.col("key").isNotNull() | F.col("value").isNotNull()).count() == 0
    # every candidate is either in the log or set aside
    assert run.checked.filter("reason IS NULL").select(*LOG_COLUMNS).subtract(log).count() == 0
