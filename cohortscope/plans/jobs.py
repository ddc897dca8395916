"""Batch jobs over the stored log: daily, backfill, replace, catch-up and erasure.

Each job computes the class log for its end dates in one plan, validates it,
then writes.  Rejected rows of the run's end dates replace earlier rejects of
those dates, so a job run twice on the same inputs leaves both tables
unchanged the second time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.operators import outcomes, quality
from cohortscope.operators.cohorts import date_range, touched_end_dates
from cohortscope.plans.pipeline import ClassLogRun
from cohortscope.plans.store import LogStore, days
from cohortscope.session import shared_dir, stored
from cohortscope.sources.tables import Sources


def default_run_date(today: dt.date | None = None) -> dt.date:
    """Yesterday: the daily job runs for classes that ended the day before."""
    return (today or dt.date.today()) - dt.timedelta(days=1)


def _last_write(sources: Sources) -> dt.datetime | None:
    """When the latest reading was written or changed."""
    return sources.entries.agg(F.max(F.greatest("created_at", "updated_at"))).first()[0]


def backfill_class_log(
    sources: Sources, store: LogStore, from_date, until_date=None, as_of_run: bool = False, **sizing
) -> DataFrame:
    """Append the log of every end date from ``from_date`` to ``until_date``.

    Equivalent to the daily job once per date, in any order: appending the
    distinct union of the days' rows not yet stored gives the same table as
    appending each day's new rows in turn.  Returns the appended rows.
    ``as_of_run`` reproduces what the default daily runs stored (readings
    written after a class's run are left out).
    """
    run = ClassLogRun(sources, from_date, until_date, as_of_run=as_of_run, **sizing).checkpoint_candidates()
    until = None if as_of_run else _last_write(sources)
    with store.ensure().one_version() as run_id:
        store.replace_rejects(run.rejected, run.lo, run.hi)
        appended = store.append(run.log_rows, run.lo, run.hi, until)
    store.note_run(run_id, "backfill", run.lo, run.hi, run.counts)
    return appended


def daily_class_log(sources: Sources, store: LogStore, run_date=None, **sizing) -> DataFrame:
    """The daily job: classes that ended on ``run_date`` (yyyyMMdd, ISO text or
    a date; default yesterday)."""
    day = date_range(run_date)[0] if run_date is not None else default_run_date()
    return backfill_class_log(sources, store, day, day, **sizing)


def class_log_replace(
    sources: Sources, store: LogStore, from_date, until_date=None, only: list[dt.date] | None = None, **sizing
) -> DataFrame:
    """Recompute end dates after source corrections and replace their stored
    rows (and rejects); dates whose new result is empty are cleared.  With
    ``only`` just those dates of the range are replaced.  Returns the stored
    rows of the range."""
    return _replace(sources, store, from_date, until_date, only, _last_write(sources), **sizing)


def _replace(sources: Sources, store: LogStore, from_date, until_date, only, written_until, **sizing) -> DataFrame:
    if only is not None:
        sources = replace(sources, classes=sources.classes.filter(F.col("finished_at").isin(only)))
    run = ClassLogRun(sources, from_date, until_date, **sizing).checkpoint_candidates()
    with store.ensure().one_version() as run_id:
        store.replace_rejects(run.rejected, run.lo, run.hi, only)
        store.replace(run.log_rows, run.lo, run.hi, only, written_until)
    store.note_run(run_id, "replace", run.lo, run.hi, run.counts)
    return store.in_range(run.lo, run.hi)


def class_log_catch_up(sources: Sources, store: LogStore, since, from_date, until_date=None, **sizing) -> DataFrame:
    """Bring the stored tables up to date with readings written or changed at or
    after ``since``.

    Without ``since`` (None) this is the latest write time that earlier runs have taken in
    for all end dates of the range, or all time if one was never run.  A run
    that stops on the way does not move it.

    Only the end dates with an enrolment that such a reading touches are
    computed again; their log, rejects and weekly results are replaced.
    Returns these dates with the changed readings and the log rows now stored.
    """
    run = ClassLogRun(sources, from_date, until_date, **sizing)
    known, until = store.ensure().written_until(run.lo, run.hi), _last_write(sources)
    everything = since is None
    if everything:
        since = known or dt.datetime(1, 1, 1)
    touched = touched_end_dates(run.windows, run.reading_plan.prune(sources.entries), since)
    shared_dir(store.spark)
    touched = touched.checkpoint(eager=True)
    dates = sorted(r[0] for r in touched.select("finished_at").collect())  # one for each day at most
    if dates:
        _replace(sources, store, dates[0], dates[-1], dates, known, **sizing)
        write_weekly_results(store, dates[0], dates[-1], dates)
    # only now, so that a run that stops on the way is caught up with later
    store.confirm(days(run.lo, run.hi) if everything else dates, until)
    rows = store.log().filter(F.col("finished_at").isin(dates)).groupBy("finished_at").agg(F.count("*").alias("log_rows"))
    return touched.join(rows, "finished_at", "left").select(
        "finished_at", "changed_readings", F.coalesce("log_rows", F.lit(0)).cast("long").alias("log_rows")
    )


def nightly_run(sources: Sources, store: LogStore, from_date, until_date=None, **sizing) -> DataFrame:
    """The unattended job: bring log, rejects and weekly results of all end dates
    from ``from_date`` to ``until_date`` (default yesterday) up to date with the
    sources, whatever changed in them.

    Only end dates with another result than before are written.  Returns one row
    for each whose log or rejects changed, which the store's history keeps:
    ``candidates``, ``rejected`` and ``log_rows`` now, and the log rows ``added``
    and ``removed``.  The three tables change at once, so a run that stopped is
    simply started again.
    """
    run = ClassLogRun(sources, from_date, until_date or default_run_date(), **sizing).checkpoint_candidates()
    before, lo, hi = store.ensure().log(), run.lo, run.hi
    log_rows, written_until = stored(run.log_rows, "log-rows"), _last_write(sources)
    with store.one_version() as run_id:
        changed = store.replace_rejects(run.rejected, lo, hi) | store.replace(
            log_rows, lo, hi, written_until=written_until, ready=True
        )
        store.replace_weekly(outcomes.weekly_results(log_rows), lo, hi)
        dates = store.spark.createDataFrame([(d,) for d in sorted(changed)], "finished_at date")
        per_date = lambda rows, **counts: rows.groupBy("finished_at").agg(*[c.alias(n) for n, c in counts.items()])
        rejected = F.count_if(F.col("reason").isNotNull())
        on_changed = lambda rows: rows.filter(F.col("finished_at").isin(sorted(changed)))
        drift = quality.log_drift(on_changed(before), on_changed(log_rows), lo, hi)
        changes = (
            dates.join(per_date(run.checked, candidates=F.count("*"), rejected=rejected), "finished_at", "left")
            .join(per_date(log_rows, log_rows=F.count("*")), "finished_at", "left")
            .join(
                per_date(drift, added=F.count_if(F.col("side") == "new"), removed=F.count_if(F.col("side") == "stale")),
                "finished_at", "left",
            )
        )
        store.note_changes(changes.fillna(0), run_id)
    store.note_run(run_id, "nightly", lo, hi, run.counts)
    return store.history(run_id).drop("run_id")


def compact_stored_tables(store: LogStore) -> DataFrame:
    """Merge the small files of the log, the rejects and the weekly results;
    returns the rows and files of each table and end date."""
    shared_dir(store.spark)
    return store.compact()


def erase_clients(store: LogStore, client_ids: Iterable[int | None]) -> DataFrame:
    """Remove the given clients from all stored tables, as a privacy request asks.

    Returns one row per client and table with the number of rows removed.  The
    source tables stay as they are; temporary copies in the checkpoint folder go
    when that folder is cleaned.
    """
    shared_dir(store.spark)
    ids = sorted({i for i in client_ids if i is not None})
    return store.ensure().erase(ids)


def client_data_export(sources: Sources, store: LogStore, client_ids: Iterable[int | None]) -> DataFrame:
    """Everything that the source and stored tables hold about the given clients,
    as an access request asks: one JSON object for each row, nulls included.

    Days and times are written as text, since JSON times would lose digits.
    """
    ids = sorted({i for i in client_ids if i is not None})
    owned = {"class_orders": sources.orders, "service_leaves": sources.leaves, "body_entries": sources.entries}
    held = [(name, "client_id", rows) for name, rows in {**owned, **store.ensure().of_clients(ids)}.items()]
    held.append(("device_documents", "member_id", sources.documents))
    parts = []
    for name, owner, rows in held:
        timed = {c for c, kind in rows.dtypes if kind.startswith(("date", "timestamp"))}
        fields = F.struct(*[F.col(c).cast("string").alias(c) if c in timed else F.col(c) for c in rows.columns])
        parts.append(rows.filter(F.col(owner).isin(ids)).select(
            F.col(owner).cast("long").alias("client_id"), F.lit(name).alias("table_name"),
            F.to_json(fields, {"ignoreNullFields": "false"}).alias("record"),
        ))
    return reduce(DataFrame.unionByName, parts)


def write_weekly_results(
    store: LogStore, from_date, until_date=None, only: list[dt.date] | None = None
) -> DataFrame:
    """Write the weekly results table (``{root}/weekly``, every column as
    text) for the stored log's end dates from ``from_date`` to
    ``until_date``, or of those in ``only``, replacing those end dates; dates
    without rows are cleared.  Returns the written rows."""
    lo, hi = date_range(from_date, until_date)
    log = store.ensure().in_range(lo, hi)
    if only is not None:
        log = log.filter(F.col("finished_at").isin(only))
    weekly = stored(outcomes.weekly_results(log), "weekly-results")
    store.replace_weekly(weekly, lo, hi, only, ready=True)
    return weekly
