"""Source snapshot from, and log appends to, relational databases over JDBC.

The daily job can read its five sources straight from the operational
database instead of Parquet exports.  Readings and documents are by far the
largest tables, so they are read in parallel slices of days.  The database first
counts the rows of each day, and the slices are cut so that they hold about as
many rows each; ranges of client ids would not, since one shared account may hold
a large part of them.  Every slice opens its own connection, and
``session_init`` (for example PostgreSQL's
``SET TRANSACTION SNAPSHOT '<id>'`` after ``BEGIN ISOLATION LEVEL REPEATABLE
READ``) makes all slices see one consistent snapshot.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope import schemas
from cohortscope.session import shared_dir
from cohortscope.sources.tables import Sources, conform


def _reader(spark: SparkSession, url: str, options: dict, session_init: str | None):
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in options.items():
        reader = reader.option(k, v)
    if session_init:
        reader = reader.option("sessionInitStatement", session_init)
    return reader


def day_slices(counts: Iterable[tuple[dt.date | None, int]], slices: int, column: str = "date") -> list[str]:
    """Conditions on a day column that cut a table into at most ``slices`` parts
    of about equal size, from the number of rows of each day.

    Every row meets exactly one of them, also a row without a day or of a day that
    was added after the count.  No part exceeds an equal share by more than a day.
    """
    sizes = sorted((day, n) for day, n in counts if day is not None)
    share, before, part, cuts = max(sum(n for _, n in sizes), 1) / slices, 0, 0, []
    for day, n in sizes:
        if int(before / share) > part:
            part = int(before / share)
            cuts.append(f"DATE '{day.isoformat()}'")
        before += n
    if not cuts:
        return ["1 = 1"]
    between = [f"{column} >= {low} AND {column} < {high}" for low, high in zip(cuts, cuts[1:])]
    return [f"{column} < {cuts[0]} OR {column} IS NULL", *between, f"{column} >= {cuts[-1]}"]


def read_jdbc_sources(
    spark: SparkSession,
    url: str,
    tables: dict[str, str],
    options: dict | None = None,
    session_init: str | None = None,
    slices: int = 64,
) -> Sources:
    """Read the five source tables over JDBC and conform them to fixed schemas.

    ``tables`` names each source table in the database, and ``options`` carries
    connection settings (driver, user, password, ...).  Readings and documents
    are read in up to ``slices`` parallel queries, so that no task reads a whole
    table.
    """
    options = dict(options or {})
    options.setdefault("fetchsize", "10000")

    def load(name: str, by_day: bool = False) -> DataFrame:
        reader = _reader(spark, url, options, session_init)
        if by_day:
            count = f"SELECT date AS day, COUNT(*) AS n FROM {tables[name]} GROUP BY date"
            counts = _reader(spark, url, options, session_init).option("query", count).load()
            days = counts.select(F.col("day").cast("date"), F.col("n").cast("long")).collect()  # one row for each day
            df = reader.jdbc(url, tables[name], predicates=day_slices(map(tuple, days), slices))
        else:
            df = reader.option("dbtable", tables[name]).load()
        # Database column types differ (int4 vs int8, numeric scale); cast to the
        # fixed types after checking every column is present.
        schema = schemas.SOURCES[name]
        missing = [f.name for f in schema.fields if f.name not in df.columns]
        if missing:
            conform(df, schema, name)
        return conform(
            df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]),
            schema,
            name,
        )

    return Sources(
        classes=load("cohort_classes"),
        orders=load("class_orders"),
        leaves=load("service_leaves"),
        entries=load("body_entries", by_day=True),
        documents=load("device_documents", by_day=True),
    )


def append_new_rows_jdbc(
    spark: SparkSession,
    rows: DataFrame,
    url: str,
    table: str,
    options: dict | None = None,
) -> DataFrame:
    """Append to a warehouse table only the rows it does not hold yet.

    Only stored rows of the end dates present in ``rows`` are read back (the
    predicate is pushed to the database), compared on all 13 columns, and the
    difference is appended in one distributed write.  The table's unique
    index on all columns remains the final guard against a concurrent writer.
    Returns the rows that were appended.
    """
    from cohortscope.operators.quality import new_log_rows

    options = dict(options or {})
    dates = [r[0] for r in rows.select("finished_at").distinct().collect()]
    if not dates:
        return rows.limit(0)
    in_list = ", ".join(f"DATE '{d.isoformat()}'" for d in dates)
    query = f"SELECT * FROM {table} WHERE finished_at IN ({in_list})"
    stored = _reader(spark, url, options, None).option("query", query).load()
    stored = stored.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.LOG_SCHEMA.fields])
    shared_dir(spark)
    # cut from its lineage, else it would be compared again with the grown table
    fresh = new_log_rows(rows, stored).checkpoint(eager=True)
    writer = fresh.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()
    return fresh
