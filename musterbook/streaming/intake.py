"""Streaming jobs for signup events: ingestion, rates, sessionization and quick cancellations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, lit
from pyspark.sql.types import StructType

from musterbook.changes import feed
from musterbook.operators import cleaning, quality
from musterbook.operators.intervals import label_runs
from musterbook.operators.lookup import KeyFilter
from musterbook.operators.rows import union_by_name, sum_by
from musterbook.operators.skew import skew_join
from musterbook.operators.venues import VenueRules
from musterbook.schemas import SIGNUPS
from musterbook.scratch import checkpoint
from musterbook.sources.batch_tables import (
    COMPACT_EVERY,
    DELETED_COLUMN,
    AppendTable,
    KeyedTable,
)
from musterbook.streaming.job import StreamingJob


class SignupIngest(StreamingJob):
    """Clean incoming signups and quarantine invalid records with their raw values."""

    _PARSED = """src_ord bigint, location string, shift_date date, start_min int, end_min int,
        email string, who string, first_name string, last_name string, signup_date string,
        signup_time string"""
    _PASSED_ON = """task string, description string, quantity string, hours double,
        spots_claimed int, assigners string, requester string, comment string, phone string,
        shirt_size string, checkin_raw string"""

    def __init__(self, spark: SparkSession, folder: str, rules: VenueRules) -> None:
        super().__init__(folder)
        self._rules = rules
        self.clean = AppendTable(
            spark, f"{folder}/clean", f"{self._PARSED}, {self._PASSED_ON}"
        )
        self.quarantine = AppendTable(
            spark,
            f"{folder}/quarantine",
            f"{self._PARSED}, faults array<string>, raw {SIGNUPS.simpleString()}",
        )

    def refine(self, export: DataFrame) -> DataFrame:
        validated = quality.inspect_signups(export, self._rules)
        raw_if_invalid = "IF(size(faults) > 0, raw, NULL) AS raw"
        return validated.selectExpr(*self.clean.schema.names, "faults", raw_if_invalid)

    def apply(self, df: DataFrame, batch: int) -> None:
        self.clean.append(df.filter("raw IS NULL"), batch)
        self.quarantine.append(df.filter("raw IS NOT NULL"), batch)

    def result(self) -> DataFrame:
        src_ord, *parsed_cols = StructType.fromDDL(self._PARSED).names
        valid = self.clean.read().selectExpr(
            "*", "'clean' AS sink", "array() AS faults"
        )
        invalid = self.quarantine.read().selectExpr("*", "'quarantine' AS sink")
        return union_by_name(invalid, valid).select(
            src_ord, "sink", "faults", *parsed_cols
        )


class SignupRate(StreamingJob):
    """Aggregate signups and pledged hours per venue over a sliding window on ``signed_at``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: VenueRules,
        window: str = "24 hours",
        slide: str = "6 hours",
    ) -> None:
        super().__init__(folder)
        self._rules = rules
        self._window = F.window("signed_at", window, slide)
        self._windows = KeyedTable(
            spark,
            f"{folder}/windows",
            "location string, window_start timestamp, signups bigint, hours_pledged double",
            ["location", "window_start"],
        )

    def refine(self, export: DataFrame) -> DataFrame:
        return (
            self._rules.classify(cleaning.clean_signups(export))
            .filter("location IS NOT NULL")
            .groupBy("location", self._window)
            .agg(count("*").alias("signups"), F.sum("hours").alias("hours_pledged"))
            .selectExpr(
                "location", "window.start AS window_start", "signups", "hours_pledged"
            )
        )

    def apply(self, df: DataFrame, batch: int) -> None:
        key_cols = ["window_start", "location"]
        previous = self._windows.read(
            before=batch, matching=KeyFilter(df.select(key_cols))
        )
        self._windows.upsert(sum_by(key_cols, previous, df), batch)

    def result(self) -> DataFrame:
        return self._windows.read().withColumn(
            "hours_pledged", F.round("hours_pledged", 6)
        )


class SignupSessions(StreamingJob):
    """Sessionize signups by email address, allowing at most ``gap_seconds`` between signups.

    Without a watermark, Spark's session windows must re-emit all sessions in every batch.
    This job instead merges new signups with the stored sessions for the same addresses, so a
    late-arriving row can extend or merge existing sessions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = 1800
    ) -> None:
        super().__init__(folder)
        self._gap_seconds = gap_seconds
        self._sessions = KeyedTable(
            spark,
            f"{folder}/sessions",
            "address string, span_start bigint, span_end bigint, signups bigint",
            ["address", "span_start"],
        )

    def prepare(self, export: DataFrame) -> DataFrame:
        signups = cleaning.clean_signups(cleaning.add_normalized_email(export))
        return signups.selectExpr(
            "address", "unix_seconds(signed_at) AS second"
        ).dropna()

    def apply(self, df: DataFrame, batch: int) -> None:
        # Pre-aggregate: signups in the same gap-sized time bucket always share a session.
        time_bucket = expr(f"floor(second / {self._gap_seconds}) AS period")
        incoming = df.groupBy("address", time_bucket).agg(
            F.min("second").alias("span_start"),
            F.max("second").alias("span_end"),
            count("*").alias("signups"),
        )
        address_filter = KeyFilter(df.select("address").distinct())
        stored = self._sessions.read(before=batch, matching=address_filter)
        spans = checkpoint(
            union_by_name(stored, incoming).withColumn("stored", isnull("period"))
        )
        labeled = label_runs(spans, ["address"], "stored", self._gap_seconds)
        # When a stored session is merged into one that starts earlier, its key must be deleted.
        affected_keys = """IF(stored AND span_start != run_start,
            array(run_start, span_start), array(run_start))"""
        sessions = (
            labeled.selectExpr("*", f"explode({affected_keys}) AS key_start")
            .groupBy("address", "key_start")
            .agg(
                F.max("span_end").alias("span_end"),
                F.sum("signups").alias("signups"),
                expr(f"every(key_start != run_start) AS {DELETED_COLUMN}"),
            )
        )
        self._sessions.upsert(
            sessions.withColumnRenamed("key_start", "span_start"), batch
        )

    def result(self) -> DataFrame:
        return self._sessions.read().selectExpr(
            "address",
            "timestamp_seconds(span_start) AS first_at",
            "timestamp_seconds(span_end) AS last_at",
            "signups",
        )


class QuickCancellations(StreamingJob):
    """Join the signup and change streams to find signups cancelled within ``within_seconds``.

    Either side may arrive arbitrarily late, so rows can never be evicted. They are stored in
    compacted tables because join state cannot distribute a hot key (a signup cancelled many times).
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        within_seconds: int = 172_800,
        compact_every: int = COMPACT_EVERY,
    ) -> None:
        super().__init__(folder)
        self._within_micros = within_seconds * 1_000_000
        signup_ddl = "src_ord bigint, task string, who string, signed_at timestamp"
        cancel_ddl = "change_id bigint, src_ord bigint, cancelled_at timestamp"
        self._signups = KeyedTable(
            spark, f"{folder}/signups", signup_ddl, ["src_ord"], compact_every
        )
        self._cancels = KeyedTable(
            spark,
            f"{folder}/cancels",
            cancel_ddl,
            ["src_ord", "change_id"],
            compact_every,
        )
        self._matches = AppendTable(
            spark,
            f"{folder}/matches",
            f"change_id bigint, {signup_ddl}, cancelled_at timestamp, seconds_held bigint",
        )

    def prepare(self, export: DataFrame, changes: DataFrame) -> DataFrame:
        signups = cleaning.clean_signups(export).select(*self._signups.schema.names)
        cancels = (
            feed.get_valid_changes(changes)
            .filter("change_kind = 'cancel'")
            .selectExpr("change_id", "src_ord", "changed_at AS cancelled_at")
        )
        return union_by_name(signups, cancels)

    def apply(self, df: DataFrame, batch: int) -> None:
        # Every new match has at least one side in this batch, so look up only this batch's keys.
        signup_filter = KeyFilter(df.select("src_ord").distinct())
        join_sides = []
        for table, incoming, seen_col in [
            (self._cancels, df.filter("change_id IS NOT NULL"), "cancel_seen"),
            (self._signups, df.filter("signed_at IS NOT NULL"), "signup_seen"),
        ]:
            stored = table.read(before=batch, matching=signup_filter).withColumn(
                seen_col, lit(True)
            )
            grouped = union_by_name(stored, incoming).groupBy(*table.schema.names)
            join_sides.append(
                checkpoint(grouped.agg((count(seen_col) > 0).alias(seen_col)))
            )
            table.upsert(join_sides[-1].filter(f"NOT {seen_col}"), batch)

        new_pairs = skew_join(*join_sides, ["src_ord"]).filter(
            "NOT (cancel_seen AND signup_seen)"
        )
        elapsed_micros = "(unix_micros(cancelled_at) - unix_micros(signed_at))"
        matches = new_pairs.filter(
            f"{elapsed_micros} BETWEEN 0 AND {self._within_micros}"
        )
        self._matches.append(
            matches.selectExpr("*", f"{elapsed_micros} div 1000000 AS seconds_held"),
            batch,
        )

    def result(self) -> DataFrame:
        return self._matches.read()
