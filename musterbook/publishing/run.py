"""End-to-end pipeline: validate the export and catalog, assign slots and publish the reports.

In the output directory, ``findings`` always holds the latest validation results, ``quarantine``
lists the rejected CSV files, and ``reports`` holds the last complete set of reports.
"""

import logging
import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from musterbook import schemas
from musterbook.functions.times import format_timestamp
from musterbook.operators import coverage, people, quality, reports
from musterbook.operators.catalog import prepare_catalog
from musterbook.operators.rows import union_by_name
from musterbook.operators.venues import VenueRules
from musterbook.publishing.store import ReportStore
from musterbook.scratch import checkpoint, run_concurrently
from musterbook.sources import csv_exports
from musterbook.sources.datasets import store

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunSettings:
    """Configuration for a pipeline run.

    A ``strict`` run publishes only if there are no fatal findings; a non-strict run publishes all
    readable data. ``resume`` reuses completed output from an interrupted run with the same
    settings and inputs. ``writers`` is the number of reports built concurrently. ``visible_only``
    restricts the signup log and omits contact details and comments from the check-in roster.
    """

    event: str
    run_time: datetime
    strict: bool = True
    file_format: str = "parquet"
    resume: bool = False
    writers: int = 4
    visible_only: bool = False


@dataclass(frozen=True)
class RunOutcome:
    """Validation counts and publication status for a run."""

    fatal_findings: int
    warnings: int
    published: bool
    refused_files: int = 0


def open_report_store(spark: SparkSession, output_dir: str) -> ReportStore:
    """Return the report store under ``output_dir``."""
    return ReportStore(spark, f"{output_dir}/reports")


def publish(
    export: DataFrame,
    shifts: DataFrame,
    rules: VenueRules,
    output_dir: str,
    settings: RunSettings,
    on_written: Callable[[str], None] | None = None,
    refused_files: int = 0,
) -> RunOutcome:
    """Validate both inputs, then replace all reports unless strict validation fails.

    ``on_written`` is called after each dataset is written. If an input lacks a required column,
    ``MissingColumnsError`` is raised before anything is written.
    """
    export = schemas.conform_to_schema(
        export, schemas.SIGNUPS, "signups", schemas.OPTIONAL_SIGNUP_COLUMNS
    )
    shifts = schemas.conform_to_schema(
        shifts, schemas.SHIFTS, "shifts", schemas.OPTIONAL_CATALOG_COLUMNS
    )

    run = Reports(export, shifts, rules, settings)
    signup_findings, catalog_findings, _ = run_concurrently(
        export.sparkSession,
        lambda: store(
            quality.findings_of(run.signups), f"{output_dir}/findings/signup_findings"
        ),
        lambda: store(
            quality.catalog_findings(shifts), f"{output_dir}/findings/catalog_findings"
        ),
        lambda: run.fingerprint,
    )
    severities = signup_findings.select("fatal").union(
        catalog_findings.selectExpr("true")
    )
    fatal_count, warning_count = severities.selectExpr(
        "count_if(fatal)", "count_if(NOT fatal)"
    ).first()
    logger.info(
        "%d fatal findings and %d warnings; see %s/findings",
        fatal_count,
        warning_count,
        output_dir,
    )
    if settings.strict and (fatal_count or refused_files):
        return RunOutcome(fatal_count, warning_count, False, refused_files)

    run.publish_to(
        open_report_store(export.sparkSession, output_dir),
        {
            "signup_findings": lambda: signup_findings,
            "catalog_findings": lambda: catalog_findings,
        },
        on_written,
    )
    return RunOutcome(fatal_count, warning_count, True, refused_files)


def publish_from_csv(
    spark: SparkSession,
    signup_dir: str,
    catalog_dir: str,
    rules: VenueRules,
    output_dir: str,
    settings: RunSettings,
) -> RunOutcome:
    """Run :func:`publish` on CSV files. Rejected files are quarantined and stop a strict run."""
    exports = csv_exports.read_folder(spark, signup_dir, csv_exports.SIGNUP_EXPORT)
    catalogs = csv_exports.read_folder(spark, catalog_dir, csv_exports.SHIFT_CATALOG)
    rejected_count = store(
        exports.refused.union(catalogs.refused), f"{output_dir}/quarantine"
    ).count()
    logger.info("%d files refused; see %s/quarantine", rejected_count, output_dir)
    return publish(
        exports.rows,
        catalogs.rows,
        rules,
        output_dir,
        settings,
        refused_files=rejected_count,
    )


class Reports:
    """Builder for a run's eight reports. Input cleaning and slot assignment run only once."""

    def __init__(
        self,
        export: DataFrame,
        shifts: DataFrame,
        rules: VenueRules,
        settings: RunSettings,
    ) -> None:
        self._rules = rules
        self._settings = settings
        raw_struct = struct(*quality.RAW_COLUMNS).alias("raw")
        signups = reports.prepare_for_reports(
            export, rules, _row_digest(export), raw_struct
        )
        self.signups, self._catalog = run_concurrently(
            export.sparkSession,
            lambda: reports.stage_signups(signups),
            lambda: checkpoint(
                prepare_catalog(shifts.select("*", _row_digest(shifts)))
            ),
        )
        self._queue = _memoize(
            lambda: reports.settle_queue(self.signups, self._catalog)
        )
        self._roster = _memoize(
            lambda: reports.build_roster(self._queue(), self._catalog)
        )
        self._persons = _memoize(lambda: reports.build_person_totals(self.signups))

    def publish_to(
        self,
        report_store: ReportStore,
        extra_builders: Mapping[str, Callable[[], DataFrame]] | None = None,
        on_written: Callable[[str], None] | None = None,
    ) -> None:
        """Replace the store's contents with the reports and any ``extra_builders`` datasets."""
        settings = self._settings
        report_store.publish(
            {**(extra_builders or {}), **self._builders()},
            settings.event,
            format_timestamp(settings.run_time),
            settings.file_format,
            settings.resume,
            settings.writers,
            on_written,
            fingerprint=self.fingerprint,
        )

    def _builders(self) -> dict[str, Callable[[], DataFrame]]:
        """Map report names to lazy builders, so a resumed run can skip completed reports.

        Reports that share slot assignments or per-person totals are adjacent. This limits how
        many intermediate results must be recomputed after an interruption.
        """
        signups = self.signups
        get_person_totals = self._persons
        settings = self._settings
        view_args = settings.event, settings.visible_only
        return {
            "signup_log": lambda: reports.signup_log(signups, *view_args),
            "checkin_roster": lambda: reports.checkin_roster(
                self._roster(), *view_args
            ),
            "unmatched_signups": lambda: reports.unmatched_signups(self._queue()),
            "coverage_report": lambda: coverage.coverage_report(
                self._roster(), get_person_totals()
            ).orderBy("day", "location"),
            "shirt_counts": lambda: people.count_shirts(get_person_totals()).orderBy(
                "shirt_size"
            ),
            "workload_report": lambda: reports.rank_workloads(get_person_totals()),
            "workload_averages": lambda: reports.stamp_last_updated(
                people.mean_workload(get_person_totals()), settings.run_time
            ),
            "contact_list": lambda: reports.contact_list(get_person_totals()),
        }

    @cached_property
    def fingerprint(self) -> str:
        """Fingerprint of the input rows the reports depend on and the ``visible_only`` setting."""
        rules = self._rules.table
        inputs = self.signups, self._catalog, rules.select(_row_digest(rules))
        digests = union_by_name(*(df.select("digest") for df in inputs))
        row_count, digest_sum = digests.selectExpr(
            "count(*)", "sum(CAST(digest AS decimal(38)))"
        ).first()
        return f"{row_count}:{digest_sum}:{'visible' if self._settings.visible_only else 'full'}"


def _row_digest(df: DataFrame) -> Column:
    # xxhash64 skips nulls, so include null flags to distinguish which columns are null.
    hash_args = ", ".join(f"isnull(`{name}`), `{name}`" for name in df.columns)
    return expr(f"xxhash64({hash_args}) AS digest")


def _memoize(build: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """Return a thread-safe wrapper that calls ``build`` on first use and caches the result."""
    lock = threading.Lock()
    cached_build = cache(build)

    def get_or_build() -> DataFrame:
        with lock:
            return cached_build()

    return get_or_build
