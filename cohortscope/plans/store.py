"""The stored log, reject and weekly tables, which stay readable while a run
writes them.

Each table is a Parquet folder partitioned by class end date, with a second
folder of the same form beside it (``log`` and ``log_other``).  Of every end
date one folder holds the version that readers see.  A run writes its new
version of a date to the other folder and then adds one small file to
``versions`` that makes all its dates and tables visible at once.  A run that
stops before that changes nothing for readers and is completed by running it
again; readers keep the version they started with until the date has been
written twice more.  Read the tables through ``LogStore``, not from their folders.

``versions`` also keeps a digest of the rows that the last run found for each
end date.  A run that finds the same rows again neither compares nor writes
them.

Rows are sorted by key, programme, dietitian and date inside each file, so
lookups skip row groups by their statistics, and Bloom filters let lookups of
a client do the same.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscope.operators.quality import new_log_rows
from cohortscope.schemas import LOG_COLUMNS, LOG_SCHEMA, REJECT_SCHEMA
from cohortscope.session import stored

SORT_KEYS = ["key", "program_id", "user_id", "date"]


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True, f.metadata) for f in schema.fields])


# One row for each table and end date that a run made visible.  ``side`` says in
# which folder, and is null for a date without rows.  ``found`` and ``digest``
# describe the rows that the run computed; ``rows`` also counts those kept from before.
VERSION_SCHEMA = (
    "version long, table_name string, finished_at date, side int, rows long, found long, digest string, "
    "written_until timestamp_ntz, run_id string"
)
LOG, REJECTS, WEEKLY = "log", "rejects", "weekly"

# Weekly results are text throughout; ``end_date`` is the partition.
WEEKLY_SCHEMA = T.StructType(
    [*(T.StructField(c, T.StringType()) for c in LOG_COLUMNS), T.StructField("end_date", T.DateType())]
)
SCHEMAS = {LOG: LOG_SCHEMA, REJECTS: REJECT_SCHEMA, WEEKLY: WEEKLY_SCHEMA}
PARTITION = {LOG: "finished_at", REJECTS: "finished_at", WEEKLY: "end_date"}
NAMES = {LOG: "log", REJECTS: "rejects", WEEKLY: "weekly_results"}

RUN_SCHEMA = "run_id string, job string, from_date date, until_date date, candidates long, accepted long, rejected long"

HISTORY_SCHEMA = (
    "run_id string, finished_at date, candidates long, rejected long, log_rows long, added long, removed long"
)
HISTORY_COLUMNS = [c.split()[0] for c in HISTORY_SCHEMA.split(", ")]


def _on(part: str, days: Iterable[dt.date]) -> Column:
    """Whether a row is of one of these end dates, as a filter on whole folders."""
    listed = ", ".join(f"DATE'{d.isoformat()}'" for d in sorted(days))
    return F.expr(f"{part} IN ({listed})") if listed else F.lit(False)


def days(lo: dt.date, hi: dt.date) -> list[dt.date]:
    return [lo + dt.timedelta(n) for n in range((hi - lo).days + 1)]


class LogStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/{LOG}"
        self.versions_path = f"{self.root}/versions"
        self.runs_path = f"{self.root}/runs"
        self.history_path = f"{self.root}/history"
        self._together: list[tuple] | None = None

    def _paths(self, table: str) -> tuple[str, str]:
        return f"{self.root}/{table}", f"{self.root}/{table}_other"

    # -- definition -------------------------------------------------------
    def ensure(self) -> "LogStore":
        """Create the tables if missing (``mode("ignore")`` writes nothing when
        the folder exists).  Each starts with one file without rows beside the
        end-date folders to come: it gives plain readers the column types."""
        tables = {path: _nullable(schema) for name, schema in SCHEMAS.items() for path in self._paths(name)}
        others = {self.versions_path: VERSION_SCHEMA, self.runs_path: RUN_SCHEMA, self.history_path: HISTORY_SCHEMA}
        for path, schema in {**tables, **others}.items():
            self.spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
        return self

    # -- versions -----------------------------------------------------------
    def current(self, table: str) -> dict[dt.date, Row]:
        """The latest version of every end date that a run has completed."""
        versions = self.spark.read.schema(VERSION_SCHEMA).parquet(self.versions_path).filter(F.col("table_name") == table)
        latest = versions.groupBy("finished_at").agg(F.max_by(F.struct("*"), "version").alias("latest"))
        return {r.finished_at: r for r in latest.select("latest.*").collect()}  # one for each day at most

    def complete_dates(self) -> DataFrame:
        """End dates whose log a run has completed, with or without rows."""
        return self.spark.createDataFrame([(d,) for d in self.current(LOG)], "finished_at date")

    @contextmanager
    def one_version(self) -> Iterator[str]:
        """Makes all that is written inside visible together at the end, or
        nothing if it fails.  Yields the run's id."""
        self._together, run_id = [], uuid.uuid4().hex
        try:
            yield run_id
            written = self._together
        finally:
            self._together = None
        self._publish(written, run_id)

    def _publish(self, written: list[tuple], run_id: str | None = None) -> None:
        if self._together is not None:
            self._together += written
            return
        if written:
            last = self.spark.read.schema(VERSION_SCHEMA).parquet(self.versions_path).agg(F.max("version")).first()[0]
            rows = [((last or 0) + 1, *entry, run_id) for entry in written]
            # a single file, so that readers see all of it or nothing
            self.spark.createDataFrame(rows, VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(self.versions_path)

    def _visible(self, table: str, dates: Iterable[dt.date] | None = None, client_ids: list[int] | None = None,
                 extra: Iterable[str] = ()) -> DataFrame:
        """The current rows of a table, or of some of its end dates or clients."""
        schema, part = SCHEMAS[table], PARTITION[table]
        current = self.current(table)
        chosen = current if dates is None else set(dates) & current.keys()
        sides = []
        for side, path in enumerate(self._paths(table)):
            own = [d for d in chosen if current[d].side == side]
            rows = self.spark.read.schema(_nullable(schema)).parquet(path).filter(_on(part, own))
            if client_ids is not None:
                rows = rows.filter(F.col("client_id").isin(client_ids))
            sides.append(rows.select(*schema.names, *extra))
        return sides[0].unionByName(sides[1])

    def log(self) -> DataFrame:
        """The stored log rows of the last completed run of each end date."""
        return self._visible(LOG)

    def rejects(self) -> DataFrame:
        return self._visible(REJECTS)

    def weekly(self) -> DataFrame:
        """The weekly results table, every column as text."""
        return self._visible(WEEKLY).select(*LOG_COLUMNS)

    def of_clients(self, client_ids: list[int]) -> dict[str, DataFrame]:
        """The current rows of some clients, by the name of their table."""
        return {NAMES[t]: self._visible(t, client_ids=client_ids).drop("end_date") for t in SCHEMAS}

    # -- writes -----------------------------------------------------------
    def _write(self, table: str, rows: DataFrame, sides: dict[dt.date, int], files: dict[dt.date, int] | None = None) -> None:
        """Write the rows of each end date to the folder that ``sides`` names,
        in place of what that folder held of the date; in so many ``files`` at
        most, if given."""
        part = PARTITION[table]
        keys = [part, *(SORT_KEYS if table != WEEKLY else ["class_id", "client_id"])]
        for side, path in enumerate(self._paths(table)):
            own = [d for d, s in sides.items() if s == side]
            if own:
                chosen = rows.filter(_on(part, own))
                if files is None:
                    # Range partitioning balances tasks by sampled boundaries, keeps
                    # each task to a few adjacent end dates (few files) and leaves
                    # files sorted for row-group skipping.
                    spread = chosen.repartitionByRange(*keys)
                else:
                    large = [F.lit(x) for d in own if files[d] > 1 for x in (d, files[d])]
                    number = F.coalesce(F.create_map(*large)[F.col(part)], F.lit(1)) if large else F.lit(1)
                    spread = chosen.repartition(part, F.pmod(F.xxhash64(*keys), number))
                (
                    spread.sortWithinPartitions(*keys)
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .option("parquet.bloom.filter.enabled#client_id", "true")
                    .partitionBy(part)
                    .parquet(path)
                )

    def _found(self, table: str, rows: DataFrame) -> dict[dt.date, Row]:
        """Number and digest of the rows of each end date."""
        digest = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).cast("string")
        found = rows.groupBy(F.col(PARTITION[table]).alias("day")).agg(F.count("*").alias("rows"), digest.alias("digest"))
        return {r.day: r for r in found.collect()}  # one for each day at most

    def _replace(self, table: str, rows: DataFrame, lo, hi, only=None, written_until: dt.datetime | None = None,
                 ready: bool = False) -> set[dt.date]:
        self.ensure()
        rows = rows.select(*SCHEMAS[table].names)
        if not ready:
            rows = stored(rows, f"new-{table}")
        current, found = self.current(table), self._found(table, rows)
        sides, versions, changed = {}, [], set()
        for day in days(lo, hi) if only is None else only:
            old, new = current.get(day), found.get(day)
            count, digest = (new.rows, new.digest) if new else (0, None)
            if (old.rows, old.found, old.digest) == (count, count, digest) if old else not count:
                side = old.side if old else None
            else:
                changed.add(day)
                side = None if not new else 1 - old.side if old and old.side is not None else 0
                if new:
                    sides[day] = side
            versions.append((table, day, side, count, count, digest, written_until))
        self._write(table, rows, sides)
        self._publish(versions)
        return changed

    def replace(self, rows: DataFrame, lo: dt.date, hi: dt.date, only: list[dt.date] | None = None,
                written_until: dt.datetime | None = None, ready: bool = False) -> set[dt.date]:
        """Make the log hold exactly ``rows`` for end dates lo..hi, or for those
        in ``only``; other end dates stay untouched.  Returns the end dates whose
        rows this changes.  Rows that are ``ready`` come from a table of their own
        and are read from there as often as needed; others are stored first."""
        return self._replace(LOG, rows, lo, hi, only, written_until, ready)

    def replace_rejects(
        self, rejected: DataFrame, lo: dt.date, hi: dt.date, only: list[dt.date] | None = None
    ) -> set[dt.date]:
        """Make the reject table hold exactly ``rejected`` for end dates lo..hi,
        or for those in ``only``."""
        return self._replace(REJECTS, rejected, lo, hi, only)

    def replace_weekly(
        self, weekly: DataFrame, lo: dt.date, hi: dt.date, only: list[dt.date] | None = None, ready: bool = False
    ) -> set[dt.date]:
        """Make the weekly table hold exactly ``weekly`` for end dates lo..hi, or
        for those in ``only``; ``ready`` as for ``replace``.

        The table is partitioned by ``end_date``, a copy of ``finished_at``, so
        that all columns of the result stay text."""
        return self._replace(WEEKLY, weekly.withColumn("end_date", F.col("finished_at").cast("date")), lo, hi, only, ready=ready)

    def append(self, rows: DataFrame, lo: dt.date, hi: dt.date, written_until: dt.datetime | None = None) -> DataFrame:
        """Append the rows of end dates lo..hi the log does not hold; return
        exactly those rows.

        Stored rows are read only for end dates whose digest differs from the
        last run's.  The difference is stored (cut from its lineage, in the
        shared checkpoint folder) before the write, so the returned frame does
        not re-evaluate against the grown table.
        """
        self.ensure()
        rows = stored(rows.select(*LOG_COLUMNS), "new-log")
        current, found = self.current(LOG), self._found(LOG, rows)
        known = lambda day: day in current and (current[day].found, current[day].digest) == (found[day].rows, found[day].digest)
        changed = [day for day in found if not known(day)]
        holding = [day for day in changed if day in current and current[day].rows]
        fresh, kept = rows.filter(_on("finished_at", changed)), None
        added = {day: found[day].rows for day in changed}
        if holding:
            kept = self._visible(LOG, holding)
            fresh = stored(new_log_rows(fresh, kept), "fresh-log")
            added = {r[0]: r[1] for r in fresh.groupBy("finished_at").count().collect()}
        sides, versions = {}, []
        for day in days(lo, hi):
            old, new = current.get(day), found.get(day)
            side, count = (old.side, old.rows) if old else (None, 0)
            if day in added:
                side = sides[day] = 1 - side if side is not None else 0
                count += added[day]
            versions.append((LOG, day, side, count, *((new.rows, new.digest) if new else (0, None)), written_until))
        self._write(LOG, fresh if kept is None else fresh.unionByName(kept), sides)
        self._publish(versions)
        return fresh

    def erase(self, client_ids: list[int]) -> DataFrame:
        """Remove every row of the given clients (distinct) from the log, the
        rejects and the weekly results; return how many rows each client had in
        each table.

        Both folders of a table are written without them, so no file keeps
        them.  Run it again if it stopped on the way.
        """
        held = []
        for table in SCHEMAS:
            rows = self._visible(table, client_ids=client_ids)
            held.append(rows.select(F.col("client_id").cast("long"), F.lit(NAMES[table]).alias("table_name")))
        removed = held[0].unionByName(held[1]).unionByName(held[2]).groupBy("client_id", "table_name").count()
        removed = removed.checkpoint(eager=True)
        for table, schema in SCHEMAS.items():
            part, current, versions = PARTITION[table], self.current(table), []
            holding = {}
            for side, path in enumerate(self._paths(table)):
                found = self.spark.read.schema(_nullable(schema)).parquet(path).filter(F.col("client_id").isin(client_ids))
                holding[side] = {r[0] for r in found.select(part).distinct().collect()}
            dates = sorted(holding[0] | holding[1])
            if not dates:
                continue
            stays = stored(self._visible(table, dates).filter(~F.col("client_id").isin(client_ids)), f"kept-{table}")
            counts = self._found(table, stays)
            filled = stays.unionByName(self._blank(table, [d for d in dates if d not in counts]))
            shown = {d: current[d].side for d in dates if d in current and current[d].side is not None}
            other = {d: 1 - shown.get(d, 1) for d in dates}
            self._write(table, filled, other)
            for day in dates:
                new, old = counts.get(day), current.get(day)
                if old:
                    count, digest = (new.rows, new.digest) if new else (0, None)
                    versions.append((table, day, other[day] if new else None, count, count, digest, old.written_until))
            self._publish(versions)
            self._write(table, filled, {d: 1 - side for d, side in other.items() if d in holding[1 - side]})
        clients = self.spark.createDataFrame([(c, n) for c in client_ids for n in NAMES.values()], "client_id long, table_name string")
        return clients.join(removed, ["client_id", "table_name"], "left").select(
            "client_id", "table_name", F.coalesce("count", F.lit(0)).cast("long").alias("rows_removed")
        )

    def _files(self, table: str) -> dict[dt.date, Row]:
        """Rows, data files and their bytes for each end date."""
        part = PARTITION[table]
        rows = self._visible(table, extra=["_metadata.file_path", "_metadata.file_size"])
        files = rows.groupBy(part, "file_path").agg(F.first("file_size").alias("size"), F.count("*").alias("rows"))
        dates = files.groupBy(F.col(part).alias("day")).agg(
            F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("size").alias("size")
        )
        return {r.day: r for r in dates.collect()}  # one for each day at most

    def compact(self, file_bytes: int = 128 << 20) -> DataFrame:
        """Merge the files of end dates that lie in more files of ``file_bytes``
        than they need; return the rows and files of each table and end date.

        The merged files become visible like any new version; then the old ones
        are emptied.  Rows stay as they are, whenever a run stops.
        """
        self.ensure()
        report = []
        for table in SCHEMAS:
            part, current, found = PARTITION[table], self.current(table), self._files(table)
            wanted = {day: -(-r.size // file_bytes) for day, r in found.items()}
            merged = {day: n for day, n in wanted.items() if found[day].files > n}
            if merged:
                self._write(table, self._visible(table, merged), {d: 1 - current[d].side for d in merged}, merged)
                kept = [(r.rows, r.found, r.digest, r.written_until) for r in map(current.get, merged)]
                self._publish([(table, d, 1 - current[d].side, *rest) for d, rest in zip(merged, kept)])
                blank = self._blank(table, merged)
                self._write(table, blank, {d: current[d].side for d in merged})
                found = self._files(table)
            report += [(NAMES[table], day, r.rows, r.files) for day, r in found.items()]
        return self.spark.createDataFrame(report, "table_name string, finished_at date, rows long, files long")

    def _blank(self, table: str, dates: Iterable[dt.date]) -> DataFrame:
        """A row without values for each end date.  A folder is only overwritten
        where there is something to write, so these stand in for no rows, where
        no reader looks."""
        days_only = self.spark.createDataFrame([(d,) for d in dates], T.StructType([T.StructField(PARTITION[table], T.DateType())]))
        none = self.spark.createDataFrame([], _nullable(SCHEMAS[table]))
        return none.unionByName(days_only, allowMissingColumns=True)

    # -- runs ---------------------------------------------------------------
    def note_run(self, run_id: str, job: str, lo: dt.date, hi: dt.date, counts: dict[str, int]) -> None:
        """Keep what a run found: candidate, accepted and rejected rows."""
        row = (run_id, job, lo, hi, counts["candidates"], counts["accepted"], counts["rejected"])
        self.spark.createDataFrame([row], RUN_SCHEMA).coalesce(1).write.mode("append").parquet(self.runs_path)

    def note_changes(self, changes: DataFrame, run_id: str) -> None:
        changes.withColumn("run_id", F.lit(run_id)).select(*HISTORY_COLUMNS).write.mode("append").parquet(self.history_path)

    def history(self, run_id: str | None = None) -> DataFrame:
        """What each nightly run, or one of them, changed; one row per run and end date."""
        versions = self.spark.read.schema(VERSION_SCHEMA).parquet(self.versions_path)
        rows = self.spark.read.schema(HISTORY_SCHEMA).parquet(self.history_path)
        if run_id is not None:
            rows = rows.filter(F.col("run_id") == run_id)
        # a run that stopped before its rows became visible changed nothing
        return rows.join(versions.select("run_id"), "run_id", "left_semi").select(*HISTORY_COLUMNS)

    def runs(self) -> DataFrame:
        """One row for each completed run with its counts."""
        return self.spark.read.schema(RUN_SCHEMA).parquet(self.runs_path)

    def written_until(self, lo: dt.date, hi: dt.date) -> dt.datetime | None:
        """Up to which write time readings have certainly been taken into the
        log of all end dates lo..hi; None if any of them has not been run."""
        current = self.current(LOG)
        times = [current[d].written_until if d in current else None for d in days(lo, hi)]
        return None if None in times else min(times)

    def confirm(self, dates: Iterable[dt.date], written_until: dt.datetime | None) -> None:
        """Note that the log of these end dates needs no change up to a write time."""
        current = self.current(LOG)
        rows = [(LOG, d, r.side, r.rows, r.found, r.digest, written_until) for d in dates if (r := current.get(d))]
        self._publish(rows)

    # -- reads ------------------------------------------------------------
    def lookup(
        self,
        program_id=None,
        user_id=None,
        client_id=None,
        key=None,
        from_date=None,
        until_date=None,
    ) -> DataFrame:
        """Stored rows matching every given parameter (dates bound ``date``
        inclusively)."""
        df = self._visible(LOG, client_ids=None if client_id is None else [client_id])
        for col, val in (("program_id", program_id), ("user_id", user_id), ("key", key)):
            if val is not None:
                df = df.filter(F.col(col) == F.lit(val))
        if from_date is not None:
            df = df.filter(F.col("date") >= F.lit(from_date))
        if until_date is not None:
            df = df.filter(F.col("date") <= F.lit(until_date))
        return df

    def in_range(self, lo: dt.date, hi: dt.date) -> DataFrame:
        return self.log().filter(F.col("finished_at").between(F.lit(lo), F.lit(hi)))


def log_table_definition(spark: SparkSession, classes: DataFrame, orders: DataFrame, entries: DataFrame) -> DataFrame:
    """The stored log's columns, types, limits and descriptions.

    The id columns take their types from the source columns they copy
    (class ids, client ids, document ids), so the definition is checked
    against the sources' schemas rather than restated.
    """
    source_types = {
        "class_id": classes.schema["id"].dataType,
        "program_id": classes.schema["program_id"].dataType,
        "user_id": classes.schema["user_id"].dataType,
        "client_id": orders.schema["client_id"].dataType,
        "by_measurements": entries.schema["measurement_id"].dataType,
    }
    rows = []
    for i, field in enumerate(LOG_SCHEMA.fields, start=1):
        dtype = field.dataType
        if field.name in source_types and source_types[field.name] != dtype:
            raise ValueError(f"{field.name}: source type {source_types[field.name]} differs from {dtype}")
        rows.append(
            (
                i,
                field.name,
                dtype.simpleString(),
                field.nullable,
                field.metadata.get("max_length"),
                field.metadata["comment"],
            )
        )
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("data_type", T.StringType(), False),
            T.StructField("nullable", T.BooleanType(), False),
            T.StructField("max_length", T.IntegerType(), True),
            T.StructField("comment", T.StringType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)
