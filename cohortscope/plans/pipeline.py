"""The class log for a range of end dates, as one lazy plan.

    classes -> finished_cohorts, with orders -> class_enrolments
    leaves  -> leave_extension                       => enrolments + extension
    entries -> clean_readings -> one join, one ranking => baseline + daily rows
    documents, raw entries -> orphan_documents -> fields => recovered rows
    candidates -> validation -> accepted (distinct) + rejected
    accepted + so_score_rows(accepted)               => class_log_rows
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cohortscope.operators import cohorts, documents, quality, readings, scores
from cohortscope.plans.sizing import EnrolmentPlan
from cohortscope.session import stored
from cohortscope.sources.tables import Sources


class ClassLogRun:
    """All intermediate results of one run over end dates ``from_date`` to
    ``until_date`` (inclusive).  Each property is a lazy DataFrame; the two
    enrolment measurements (one aggregate row each) are the only eager steps.
    """

    def __init__(self, sources: Sources, from_date, until_date=None, as_of_run: bool = False, **sizing):
        """``as_of_run`` builds the log as each class's default daily run saw
        it: only readings written before 00:00 on the day after the class end
        count, for the rankings and for linking documents."""
        self.sources = sources
        self.as_of_run = as_of_run
        self.lo, self.hi = cohorts.date_range(from_date, until_date)
        self.sizing = sizing
        self._ranked: DataFrame | None = None

    @cached_property
    def cohorts(self) -> DataFrame:
        return cohorts.finished_cohorts(self.sources.classes, self.lo, self.hi)

    @cached_property
    def enrolments(self) -> DataFrame:
        return cohorts.class_enrolments(self.cohorts, self.sources.orders)

    @cached_property
    def extension(self) -> DataFrame:
        return cohorts.leave_extension(self.sources.leaves)

    @cached_property
    def enrolments_ext(self) -> DataFrame:
        return cohorts.with_extension(self.enrolments, self.extension)

    @cached_property
    def readings(self) -> DataFrame:
        return readings.clean_readings(self.sources.entries)

    @cached_property
    def reading_plan(self):
        return readings.plan_for(self.enrolments_ext, **self.sizing)

    @cached_property
    def document_plan(self):
        """The reading plan's measurement (its span covers every document
        window) applied to the enrolments without their extension."""
        rp = self.reading_plan
        return EnrolmentPlan(self.enrolments, rp.rows, rp.first_day, rp.end_day, rp.max_broadcast_rows, rp.salt_buckets)

    @cached_property
    def baseline_and_daily(self) -> DataFrame:
        return readings.baseline_and_daily(self.reading_plan, self.readings, as_of_run=self.as_of_run)

    def _part(self, part: str) -> DataFrame:
        if self._ranked is not None:
            return self._ranked.filter(F.col("part") == part).drop("part")
        return readings.baseline_and_daily(
            self.reading_plan, self.readings, parts=(part,), as_of_run=self.as_of_run
        ).drop("part")

    @property
    def baseline(self) -> DataFrame:
        return self._part(readings.BASELINE)

    @property
    def daily(self) -> DataFrame:
        return self._part(readings.DAILY)

    def checkpoint_readings(self) -> "ClassLogRun":
        """Rank the baseline and daily readings once, for reports that use both."""
        self._ranked = stored(self.baseline_and_daily, "readings")
        return self

    @cached_property
    def orphans(self) -> DataFrame:
        return documents.orphan_documents(
            self.document_plan, self.sources.documents, self.sources.entries, as_of_run=self.as_of_run
        )

    @cached_property
    def recovered(self) -> DataFrame:
        # only documents dated inside some class window can be orphans, so the
        # scan of the (wide) document text is pruned to that span
        # and to the providers that orphans come from
        docs = self.document_plan.prune(self.sources.documents).filter(F.col("provider") != documents.SKIPPED_PROVIDER)
        return documents.recovered_rows(self.orphans, self.enrolments, docs)

    @cached_property
    def candidates(self) -> DataFrame:
        ranked = self.baseline_and_daily.drop("part").withColumn("bad_json", F.lit(False))
        return ranked.unionByName(self.recovered)

    @cached_property
    def checked(self) -> DataFrame:
        return quality.with_reason(self.candidates)

    def checkpoint_candidates(self) -> "ClassLogRun":
        """Materialise the validated candidates once (a table in the shared
        checkpoint folder), so rejects, log rows and scores are all derived from them without recomputing the joins and rankings, and a
        lost executor does not send the run back to the sources.  ``counts``
        then has their number, taken while they were written."""
        for name in ("accepted", "log_rows"):
            self.__dict__.pop(name, None)
        seen = Observation()
        counted = self.checked.observe(
            seen,
            F.count(F.lit(1)).alias("candidates"),
            F.count_if(F.col("reason").isNull()).alias("accepted"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        )
        self.__dict__["checked"] = stored(counted, "candidates")
        self.counts = seen.get
        return self

    @property
    def rejected(self) -> DataFrame:
        return quality.rejected(self.checked)

    @cached_property
    def accepted(self) -> DataFrame:
        """Valid, distinct candidates, dealt out and sorted by measurement group so
        the score aggregation and window reuse the de-duplication shuffle and sort."""
        return quality.accepted(self.checked)

    @property
    def scores(self) -> DataFrame:
        return scores.so_score_rows(self.accepted)

    @property
    def score_components(self) -> DataFrame:
        return scores.score_components(self.accepted)

    @cached_property
    def log_rows(self) -> DataFrame:
        """Validated, duplicate-free baseline, daily, recovered and score rows.

        One shuffle by measurement group serves both the de-duplication and
        the score window, so the candidates are computed once.
        """
        return scores.with_scores(self.accepted)

    @property
    def windows(self) -> DataFrame:
        return cohorts.enrolment_windows(self.enrolments_ext)
