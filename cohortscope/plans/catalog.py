"""Named queries over a folder of source tables: ``fn(spark, root)``.

Each function reads the five source tables under ``root`` (``{root}/{table}.parquet``)
and runs one job or report over them whole.  Where a job takes end dates,
the catalogue runs it over every end date present in ``cohort_classes``
(the smallest to the largest ``finished_at``); jobs that write a stored log
write into a new folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cohortscope.operators import attendance, cohorts, documents, outcomes, progress, quality, readings, release, reports
from cohortscope.plans import jobs
from cohortscope.plans.pipeline import ClassLogRun
from cohortscope.plans.store import LogStore, log_table_definition
from cohortscope.session import scratch_path
from cohortscope.sources.tables import Sources, read_sources

FAR_PAST = dt.date(1900, 1, 1)


def _sources(spark: SparkSession, root: str) -> Sources:
    """The source tables; exports of one large file still use all cores."""
    return read_sources(spark, root, spread_scans=True)


def end_date_span(sources: Sources) -> tuple[dt.date, dt.date]:
    """Smallest and largest class end date (one aggregate row)."""
    row = sources.classes.agg(F.min("finished_at").alias("lo"), F.max("finished_at").alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        return FAR_PAST, FAR_PAST
    return lo, hi


def whole_run(spark: SparkSession, root: str) -> ClassLogRun:
    sources = _sources(spark, root)
    lo, hi = end_date_span(sources)
    return ClassLogRun(sources, lo, hi)


def _store(spark: SparkSession) -> LogStore:
    return LogStore(spark, scratch_path(spark, "class-log"))


# -- classes and enrolments -------------------------------------------------
def finished_cohorts(spark, root):
    return whole_run(spark, root).cohorts


def class_enrolments(spark, root):
    return whole_run(spark, root).enrolments


def leave_extension(spark, root):
    return cohorts.leave_extension(_sources(spark, root).leaves)


def enrolment_windows(spark, root):
    return whole_run(spark, root).windows


def overlapping_enrolments(spark, root):
    s = _sources(spark, root)
    return cohorts.overlapping_enrolments(s.classes, s.orders)


def leave_anomalies(spark, root):
    s = _sources(spark, root)
    return cohorts.leave_anomalies(s.leaves, s.orders, s.classes)


def class_date_anomalies(spark, root):
    """``as_of`` is the snapshot day: the day after the latest reading."""
    s = _sources(spark, root)
    last = s.entries.agg(F.max("date")).first()[0] or dt.date.today()
    return cohorts.class_date_anomalies(s.classes, last + dt.timedelta(days=1))


# -- readings -----------------------------------------------------------------
def clean_readings(spark, root):
    return readings.clean_readings(_sources(spark, root).entries)


def baseline_readings(spark, root):
    return whole_run(spark, root).baseline


def baseline_class_wide(spark, root):
    run = whole_run(spark, root)
    return readings.baseline_class_wide(run.reading_plan, run.readings)


def daily_latest_readings(spark, root):
    return whole_run(spark, root).daily


def cohort_day_alignment(spark, root):
    run = whole_run(spark, root)
    return readings.cohort_day_alignment(run.reading_plan, run.readings)


def client_daily_latest(spark, root):
    return readings.client_daily_latest(readings.clean_readings(_sources(spark, root).entries))


def same_day_corrections(spark, root):
    return readings.same_day_corrections(readings.clean_readings(_sources(spark, root).entries))


def entries_window_extract(spark, root):
    run = whole_run(spark, root)
    return outcomes.entries_window_extract(run.reading_plan, run.sources.entries)


def late_readings_for_rerun(spark, root):
    run = whole_run(spark, root)
    return outcomes.late_readings_for_rerun(run.reading_plan, run.readings)


# -- documents ------------------------------------------------------------
def provider_source_codes(spark, root):
    return documents.provider_source_codes(_sources(spark, root).documents)


def orphan_documents(spark, root):
    return whole_run(spark, root).orphans


def flatten_documents(spark, root):
    return documents.flatten_documents(_sources(spark, root).documents)


def recovered_rows(spark, root):
    return whole_run(spark, root).recovered


def recover_one_document(spark, root):
    """The single-document entry point, for the first orphan document (by
    class id, then document id) of the whole run."""
    run = whole_run(spark, root)
    first = run.orphans.orderBy("class_id", "document_id").select("class_id", "document_id").first()
    s = run.sources
    if first is None:
        return documents.recover_one_document(s.classes, s.orders, s.documents, -1, -1)
    return documents.recover_one_document(s.classes, s.orders, s.documents, first[0], first[1])


def partly_synced_documents(spark, root):
    s = _sources(spark, root)
    return documents.partly_synced_documents(s.documents, s.entries)


def document_parse_failures(spark, root):
    return documents.document_parse_failures(_sources(spark, root).documents)


def json_field_inventory(spark, root):
    docs = _sources(spark, root).documents
    flat = documents.explode_fields(docs.select(F.col("id").alias("document_id"), "provider", "data"))
    return reports.json_field_inventory(flat)


def unknown_providers(spark, root):
    return reports.unknown_providers(_sources(spark, root).documents)


def document_link_mismatch(spark, root):
    s = _sources(spark, root)
    return reports.document_link_mismatch(s.entries, s.documents)


def source_code_mismatch(spark, root):
    s = _sources(spark, root)
    return reports.source_code_mismatch(s.entries, s.documents)


def orphan_rate_by_provider(spark, root):
    s = _sources(spark, root)
    return reports.orphan_rate_by_provider(s.documents, s.entries)


# -- raw-table reports ------------------------------------------------------
def duplicate_entries_report(spark, root):
    return reports.duplicate_entries_report(_sources(spark, root).entries)


def metric_key_inventory(spark, root):
    return reports.metric_key_inventory(_sources(spark, root).entries)


def key_variants(spark, root):
    return reports.key_variants(_sources(spark, root).entries)


def approx_active_clients_weekly(spark, root):
    return reports.approx_active_clients_weekly(_sources(spark, root).entries)


def approx_metric_quantiles(spark, root):
    return reports.approx_metric_quantiles(_sources(spark, root).entries)


def device_agreement(spark, root):
    return reports.device_agreement(_sources(spark, root).entries)


# -- the log ---------------------------------------------------------------
def so_score_rows(spark, root):
    return whole_run(spark, root).scores


def score_components(spark, root):
    return whole_run(spark, root).score_components


def rejected_log_rows(spark, root):
    return whole_run(spark, root).rejected


def class_log_rows(spark, root):
    return whole_run(spark, root).log_rows


def reject_reason_counts(spark, root):
    return outcomes.reject_reason_counts(whole_run(spark, root).rejected)


def weekly_results(spark, root):
    return outcomes.weekly_results(whole_run(spark, root).log_rows)


def weekly_results_wide(spark, root):
    return outcomes.weekly_results_wide(outcomes.weekly_results(whole_run(spark, root).log_rows))


def class_week_retention(spark, root):
    run = whole_run(spark, root)
    return outcomes.class_week_retention(run.cohorts, run.enrolments, run.daily)


def enrolment_coverage(spark, root):
    run = whole_run(spark, root).checkpoint_readings()
    return outcomes.enrolment_coverage(run.enrolments, run.baseline, run.daily, run.orphans)


def baseline_to_final_change(spark, root):
    run = whole_run(spark, root).checkpoint_readings()
    return outcomes.baseline_to_final_change(run.baseline, run.daily)


def programme_progress_curve(spark, root):
    run = whole_run(spark, root).checkpoint_readings()
    return progress.programme_progress_curve(run.baseline, run.daily)


def daily_metric_series(spark, root):
    run = whole_run(spark, root)
    return progress.daily_metric_series(run.daily, run.windows)


def research_release(spark, root):
    """All classes, under a secret made for this release alone."""
    return release.research_release(whole_run(spark, root).log_rows, secrets.token_hex())


def results_after_class(spark, root):
    run = whole_run(spark, root)
    return progress.results_after_class(run.daily, run.windows, readings.client_daily_latest(run.readings))


def _mid_course(sources: Sources) -> dt.date:
    """Four weeks after the median class start."""
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY unix_date(started_at))").cast("int")
    start = cohorts.running_cohorts(sources.classes, dt.date.max).agg(median).first()[0] or 0
    return dt.date(1970, 1, 1) + dt.timedelta(days=start + 28)


def running_class_report(spark, root):
    """Every class running four weeks after the median class start."""
    s = _sources(spark, root)
    return progress.running_class_report(s.classes, s.orders, s.leaves, s.entries, _mid_course(s))


def stopping_risk(spark, root):
    """For every class running four weeks after the median class start."""
    s = _sources(spark, root)
    return attendance.stopping_risk(s.classes, s.orders, s.leaves, s.entries, _mid_course(s))


def implausible_readings(spark, root):
    return progress.implausible_readings(_sources(spark, root).entries)


def class_outcome_summary(spark, root):
    run = whole_run(spark, root).checkpoint_readings()
    change = outcomes.baseline_to_final_change(run.baseline, run.daily)
    return outcomes.class_outcome_summary(run.cohorts, run.enrolments, run.daily, change, run.log_rows)


def log_table_definition_of(spark, root):
    s = _sources(spark, root)
    return log_table_definition(spark, s.classes, s.orders, s.entries)


# -- stored-log jobs --------------------------------------------------------
def daily_class_log(spark, root):
    """The daily job for the latest class end date, into a new stored log."""
    sources = _sources(spark, root)
    _, hi = end_date_span(sources)
    return jobs.daily_class_log(sources, _store(spark), hi)


def backfill_class_log(spark, root):
    sources = _sources(spark, root)
    lo, hi = end_date_span(sources)
    return jobs.backfill_class_log(sources, _store(spark), lo, hi)


def class_log_replace(spark, root):
    """Backfill every end date, then replace them all from the sources."""
    sources = _sources(spark, root)
    lo, hi = end_date_span(sources)
    store = _store(spark)
    jobs.backfill_class_log(sources, store, lo, hi)
    return jobs.class_log_replace(sources, store, lo, hi)


def class_log_catch_up(spark, root):
    """A log as the daily runs stored it, caught up with the last year's writes."""
    sources = _sources(spark, root)
    lo, hi = end_date_span(sources)
    last = sources.entries.agg(F.max(F.greatest("created_at", "updated_at"))).first()[0] or dt.datetime.now()
    store = _store(spark)
    jobs.backfill_class_log(sources, store, lo, hi, as_of_run=True)
    jobs.write_weekly_results(store, lo, hi)
    return jobs.class_log_catch_up(sources, store, last - dt.timedelta(days=365), lo, hi)


def nightly_run(spark, root):
    """The nightly job over every class end date, into new stored tables."""
    sources = _sources(spark, root)
    return jobs.nightly_run(sources, _store(spark), *end_date_span(sources))


def compact_stored_tables(spark, root):
    """Upkeep after the stored tables have been filled for every class end date."""
    sources = _sources(spark, root)
    lo, hi = end_date_span(sources)
    store = _store(spark)
    jobs.backfill_class_log(sources, store, lo, hi)
    jobs.write_weekly_results(store, lo, hi)
    return jobs.compact_stored_tables(store)


def _filled_with_first_class(spark, root):
    """Sources, stored tables after a backfill of all classes, and everyone in the
    class with the smallest id that has a log."""
    sources = _sources(spark, root)
    lo, hi = end_date_span(sources)
    store = _store(spark)
    jobs.backfill_class_log(sources, store, lo, hi)
    jobs.write_weekly_results(store, lo, hi)
    enrolled = ClassLogRun(sources, lo, hi).enrolments
    first = enrolled.agg(F.min("class_id")).first()[0]
    return sources, store, [r[0] for r in enrolled.where(F.col("class_id") == first).select("client_id").collect()]


def erase_clients(spark, root):
    """Everyone in the first class, erased from the stored tables."""
    _, store, clients = _filled_with_first_class(spark, root)
    return jobs.erase_clients(store, clients)


def client_data_export(spark, root):
    """What the source and stored tables hold about everyone in the first class."""
    return jobs.client_data_export(*_filled_with_first_class(spark, root))


def class_log_restart(spark, root):
    """A backfill that stopped after its first end date, started again."""
    sources = _sources(spark, root)
    lo, hi = end_date_span(sources)
    store = _store(spark)
    jobs.daily_class_log(sources, store, lo)
    jobs.backfill_class_log(sources, store, lo, hi)
    return store.in_range(lo, hi)


def new_log_rows(spark, root):
    """Rows of the whole run that a log holding only the earliest end date
    does not hold yet."""
    sources = _sources(spark, root)
    lo, hi = end_date_span(sources)
    store = _store(spark)
    jobs.daily_class_log(sources, store, lo)
    return quality.new_log_rows(ClassLogRun(sources, lo, hi).log_rows, store.in_range(lo, hi))


def log_lookup(spark, root):
    """Stored weight rows of every class, after a backfill."""
    sources = _sources(spark, root)
    lo, hi = end_date_span(sources)
    store = _store(spark)
    jobs.backfill_class_log(sources, store, lo, hi)
    return store.lookup(key="weight")


def log_drift(spark, root):
    """The log as the default daily runs stored it (readings written after a
    class's run left out) against a fresh computation of the same end dates:
    'new' rows come from late readings, 'stale' rows are those they replace."""
    sources = _sources(spark, root)
    lo, hi = end_date_span(sources)
    store = _store(spark)
    jobs.backfill_class_log(sources, store, lo, hi, as_of_run=True)
    return quality.log_drift(store.log(), ClassLogRun(sources, lo, hi).log_rows, lo, hi)


def stored_log_audit(spark, root):
    sources = _sources(spark, root)
    lo, hi = end_date_span(sources)
    store = _store(spark)
    jobs.backfill_class_log(sources, store, lo, hi)
    return quality.stored_log_audit(store.log())


# -- streams (run to completion over the files present, then read) ----------
def stream_client_daily_latest(spark, root):
    from cohortscope.streaming import latest
    from cohortscope.streaming.sinks import stream_table

    out = scratch_path(spark, "stream-latest")
    query = latest.start_client_daily_latest(stream_table(spark, root, "body_entries"), f"{out}/rows", f"{out}/checkpoint")
    query.awaitTermination()
    return latest.client_daily_latest_view(spark, f"{out}/rows")


def stream_silence_alerts(spark, root):
    from cohortscope.streaming import silence
    from cohortscope.streaming.sinks import stream_table

    out = scratch_path(spark, "stream-silence")
    query = silence.start_measured_days(stream_table(spark, root, "body_entries"), f"{out}/days", f"{out}/checkpoint")
    query.awaitTermination()
    s = _sources(spark, root)
    return silence.silence_alerts(spark, f"{out}/days", s.classes, s.orders)


def stream_document_flatten(spark, root):
    from cohortscope.streaming import documents as stream_documents
    from cohortscope.streaming.sinks import stream_table

    out = scratch_path(spark, "stream-documents")
    query = stream_documents.start_document_flatten(
        stream_table(spark, root, "device_documents"), f"{out}/rows", f"{out}/checkpoint"
    )
    query.awaitTermination()
    return stream_documents.flattened_view(spark, f"{out}/rows")


def _incremental(spark, root, products):
    from cohortscope.streaming.class_log import IncrementalClassLog
    from cohortscope.streaming.sinks import stream_table

    sources = _sources(spark, root)
    lo, hi = end_date_span(sources)
    out = scratch_path(spark, "stream-class-log")
    log = IncrementalClassLog(spark, sources.classes, sources.orders, sources.leaves, f"{out}/tables", lo, hi, products)
    query = log.start(
        stream_table(spark, root, "body_entries"), stream_table(spark, root, "device_documents"), f"{out}/checkpoint"
    )
    query.awaitTermination()
    return log


def stream_orphan_recovery(spark, root):
    return _incremental(spark, root, ("recovered",)).view("recovered")


def stream_class_log(spark, root):
    return _incremental(spark, root, ("log", "rejects")).log()
