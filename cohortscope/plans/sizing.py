"""Join strategy for enrolments against readings and documents.

Enrolments (classes ending in the run's dates times their registered
clients) are small for a daily run and can be large for a backfill over
years.  Readings are the largest table and one shared kiosk account may hold
a large share of them, so a plain shuffle join on ``client_id`` would send
that account's rows to one task.

``EnrolmentPlan`` measures the enrolment side once (row count and the date
span its windows need, one aggregate row) and then

* prunes the scan of readings and documents to that date span (the bounds are
  literals, so they reach the Parquet row-group statistics);
* broadcasts the enrolments when their measured row count is within
  ``max_broadcast_rows`` (default 500,000 rows of seven narrow columns, a few
  tens of MB, since a broadcast passes through the driver): the big side is
  then joined where it lies, with no shuffle and no hot task;
* otherwise salts the join: each big-side row gets a salt from its own
  columns, the enrolment side is replicated over all salts, and the join key
  is ``(client_id, salt)``, which splits any hot client over
  ``salt_buckets`` tasks.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 500_000
DEFAULT_SALT_BUCKETS = 16


@dataclass
class EnrolmentPlan:
    enrolments: DataFrame
    rows: int
    first_day: dt.date | None
    end_day: dt.date | None
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
    salt_buckets: int = DEFAULT_SALT_BUCKETS

    @classmethod
    def measure(
        cls,
        enrolments: DataFrame,
        lower: Column,
        upper: Column,
        max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
        salt_buckets: int = DEFAULT_SALT_BUCKETS,
    ) -> "EnrolmentPlan":
        """``lower``/``upper`` give each enrolment's first needed day and its
        exclusive end; the plan keeps the smallest and largest of them."""
        row = enrolments.agg(
            F.count(F.lit(1)).alias("n"), F.min(lower).alias("lo"), F.max(upper).alias("hi")
        ).first()
        return cls(enrolments, int(row["n"]), row["lo"], row["hi"], max_broadcast_rows, salt_buckets)

    @property
    def broadcastable(self) -> bool:
        return self.rows <= self.max_broadcast_rows

    def prune(self, df: DataFrame, date_col: str = "date") -> DataFrame:
        """Keep rows whose date lies in the span any enrolment window needs."""
        if self.first_day is None or self.end_day is None:
            return df.filter(F.lit(False))
        d = F.col(date_col)
        return df.filter((d >= F.lit(self.first_day)) & (d < F.lit(self.end_day)))

    def join(self, big: DataFrame, big_client: str, salt_from: list[str]) -> DataFrame:
        """Inner join of ``big`` with the enrolments on client id.

        ``big_client`` names the client column of ``big``; the result has the
        enrolment's ``client_id`` and every column of both sides.
        """
        enr = self.enrolments
        if big_client != "client_id":
            big = big.withColumnRenamed(big_client, "client_id")
        if self.broadcastable:
            return big.join(F.broadcast(enr), "client_id")
        n = self.salt_buckets
        salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*salt_from), F.lit(n)).cast("int"))
        salted_enr = enr.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
        return salted_big.join(salted_enr, ["client_id", "_salt"]).drop("_salt")
