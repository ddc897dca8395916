"""Source tables are read with fixed schemas; a missing or re-typed column stops the run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortscope import schemas
from cohortscope.sources.jdbc import day_slices
from cohortscope.sources.tables import SchemaMismatch, conform, read_sources, read_table


def test_conform_orders_and_widens(spark):
    df = spark.createDataFrame([("registered", 7, 1)], "aasm_state string, client_id int, group_class_id long")
    out = conform(df, schemas.ORDERS, "class_orders")
    assert out.columns == ["group_class_id", "client_id", "aasm_state"]
    assert out.schema["client_id"].dataType == schemas.ORDERS["client_id"].dataType


def test_missing_column_stops(spark):
    df = spark.createDataFrame([(1, 7)], "group_class_id long, client_id long")
    with pytest.raises(SchemaMismatch, match="aasm_state"):
        conform(df, schemas.ORDERS, "class_orders")


def test_retyped_column_stops(spark):
    df = spark.createDataFrame([(1, 7, "x")], "group_class_id long, client_id string, aasm_state string")
    with pytest.raises(SchemaMismatch, match="client_id"):
        conform(df, schemas.ORDERS, "class_orders")


def test_reads_the_test_tables(spark, data_dir):
    src = read_sources(spark, str(data_dir / "sf0.001"))
    assert [(f.name, f.dataType) for f in src.entries.schema] == [(f.name, f.dataType) for f in schemas.ENTRIES]
    assert src.documents.filter(F.col("id").isNull()).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", ["body_entries", "device_documents"])
def test_day_slices_are_balanced_and_hold_each_row_once(spark, data_dir, folder, table):
    rows = read_table(spark, str(data_dir / folder), table)
    counts = [tuple(r) for r in rows.groupBy("date").count().collect()]
    slices = day_slices(counts, 16)
    assert 8 <= len(slices) <= 16
    inside = [F.coalesce(F.expr(s), F.lit(False)).cast("int") for s in slices]
    found = rows.select(*[i.alias(f"s{n}") for n, i in enumerate(inside)], sum(inside).alias("slices"))
    assert [r[0] for r in found.select("slices").distinct().collect()] == [1]
    sizes = list(found.drop("slices").groupBy().sum().first())
    missing = sum(n for day, n in counts if day is None)
    assert max(sizes) <= sum(sizes) / 16 + max(n for _, n in counts) + missing


def test_day_slices_of_few_days():
    day = dt.date(2025, 1, 1)
    assert day_slices([], 4) == day_slices([(None, 5)], 4) == day_slices([(day, 5)], 4) == ["1 = 1"]
    # one day holds nearly everything
    assert day_slices([(day, 1), (dt.date(2025, 1, 2), 98), (dt.date(2025, 1, 3), 1)], 4) == [
        "date < DATE '2025-01-03' OR date IS NULL", "date >= DATE '2025-01-03'"
    ]
