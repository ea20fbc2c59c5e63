"""Streaming jobs for volunteer data: the mailing list, shirt counts and hours per person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from musterbook.changes.stores import SignupStore
from musterbook.operators.cleaning import clean_signups
from musterbook.operators.lookup import KeyFilter
from musterbook.operators.rows import sum_by
from musterbook.schemas import PERSON_KEY, table_schema
from musterbook.scratch import checkpoint
from musterbook.sources.batch_tables import DELETED_COLUMN, KeyedTable
from musterbook.streaming.job import StreamingJob


class ContactList(StreamingJob):
    """Track the earliest signup per email, replacing it if an earlier one arrives late."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        self._contacts = KeyedTable(
            spark,
            f"{folder}/contacts",
            """email string, src_ord bigint, first_name string, last_name string,
            signup_date string, signup_time string, signups bigint""",
            ["email"],
        )

    def prepare(self, export: DataFrame) -> DataFrame:
        earliest = """min(struct(
            isnull(signup_date) AS undated, signup_date, isnull(signup_time) AS untimed,
            signup_time, src_ord, first_name, last_name))"""
        return (
            clean_signups(export)
            .groupBy("email")
            .agg(expr(f"{earliest} AS earliest"), count("*").alias("signups"))
            .select("email", "earliest.*", "signups")
        )

    def apply(self, df: DataFrame, batch: int) -> None:
        self._contacts.upsert(df, batch)

    def result(self) -> DataFrame:
        return self._contacts.read()


class ShirtCounts(StreamingJob):
    """Maintain an exact distinct count of people per shirt size."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        self._counts = KeyedTable(
            spark,
            f"{folder}/counts",
            "shirt_size string, shirts bigint",
            ["shirt_size"],
        )
        key_cols = [*PERSON_KEY, "shirt_size"]
        self._seen = KeyedTable(
            spark, f"{folder}/seen", table_schema(*key_cols), key_cols
        )

    def refine(self, export: DataFrame) -> DataFrame:
        # A streaming dropDuplicates would shuffle all rows of a high-volume account to one task.
        with_size = clean_signups(export).filter("shirt_size IS NOT NULL")
        return with_size.select(*self._seen.schema.names).distinct()

    def apply(self, df: DataFrame, batch: int) -> None:
        seen = self._seen.read(before=batch, matching=KeyFilter(df))
        new_rows = checkpoint(df.join(seen, df.columns, "left_anti"))
        size_filter = KeyFilter(new_rows.select("shirt_size").distinct())
        previous = self._counts.read(before=batch, matching=size_filter)
        deltas = new_rows.selectExpr("shirt_size", "1 AS shirts")
        self._counts.upsert(sum_by(["shirt_size"], previous, deltas), batch)
        self._seen.upsert(new_rows, batch)

    def result(self) -> DataFrame:
        return self._counts.read()


class Workload(StreamingJob):
    """Maintain signups and hours per person by applying the change feed to an initial export.

    Each change retracts the contribution of the row it replaces. Hours are summed as decimals so
    retractions leave no rounding error; only values too large for a decimal are summed as doubles.
    """

    _EXACT_BELOW = 1e12

    def __init__(self, folder: str, export: DataFrame) -> None:
        super().__init__(folder)
        spark = export.sparkSession
        self._signups = SignupStore(spark, folder)
        self._workload = KeyedTable(
            spark,
            f"{folder}/workload",
            """email string, who string, first_name string, last_name string, signups bigint,
            num_shifts bigint, exact_hours decimal(38, 14), outsized_hours double""",
            PERSON_KEY,
        )
        self._signups.seed(export)
        self._workload.seed(sum_by(PERSON_KEY, self._credit(export, "+")))

    def prepare(self, changes: DataFrame) -> DataFrame:
        return changes

    def apply(self, df: DataFrame, batch: int) -> None:
        applied_changes = self._signups.merge(df, batch)
        is_upsert = "change_kind = 'upsert'"
        additions = self._credit(applied_changes.filter(is_upsert), "+")
        retractions = self._credit(
            applied_changes.select("previous.*").filter(is_upsert), "-"
        )
        deltas = checkpoint(sum_by(PERSON_KEY, additions, retractions))
        previous = self._workload.read(
            before=batch, matching=KeyFilter(deltas.select(*PERSON_KEY))
        )
        totals = sum_by(PERSON_KEY, previous, deltas)
        self._workload.upsert(
            totals.withColumn(DELETED_COLUMN, expr("signups = 0")), batch
        )

    def result(self) -> DataFrame:
        return self._workload.read().selectExpr(
            *PERSON_KEY,
            "signups",
            "num_shifts",
            "round(CAST(exact_hours AS double) + outsized_hours, 6) AS hours_worked",
        )

    def _credit(self, export: DataFrame, sign: str) -> DataFrame:
        fits_decimal = f"abs(hours) < {self._EXACT_BELOW}"
        return clean_signups(export).selectExpr(
            *PERSON_KEY,
            f"{sign}1 AS signups",
            f"{sign}CAST(hours IS NOT NULL AS int) AS num_shifts",
            f"CAST(IF({fits_decimal}, {sign}hours, 0) AS decimal(28, 14)) AS exact_hours",
            f"IF({fits_decimal}, 0, {sign}hours) AS outsized_hours",
        )
