"""Load Parquet input tables from a folder and prepare them for jobs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from musterbook import schemas
from musterbook.operators import cleaning
from musterbook.operators.catalog import prepare_catalog
from musterbook.operators.venues import VenueRules


class Tables:
    """Input tables at ``<folder>/<name>.parquet``, loaded and schema-checked on first access."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    @cached_property
    def export(self) -> DataFrame:
        """The raw export from the signup site, including placeholders."""
        return self._open("signups", schemas.SIGNUPS, schemas.OPTIONAL_SIGNUP_COLUMNS)

    @cached_property
    def shifts(self) -> DataFrame:
        """The stored shift catalog, before parsing."""
        return self._open("shifts", schemas.SHIFTS, schemas.OPTIONAL_CATALOG_COLUMNS)

    @cached_property
    def rules(self) -> VenueRules:
        """The keyword rules that map tasks to venues."""
        return VenueRules(self._open("venue_rules", schemas.VENUE_RULES))

    @cached_property
    def sheet(self) -> DataFrame:
        """The coordinators' live catalog sheet, with all values as strings."""
        return self._open("shift_sheet", schemas.SHIFT_SHEET)

    @cached_property
    def changes(self) -> DataFrame:
        """The site's change feed of upserts and cancellations."""
        return self._open(
            "signup_changes", schemas.SIGNUP_CHANGES, schemas.OPTIONAL_SIGNUP_COLUMNS
        )

    @cached_property
    def signup_files(self) -> DataFrame:
        """Uploaded CSV exports, one file per row."""
        return self._open("signup_files", schemas.UPLOADS)

    @cached_property
    def catalog_files(self) -> DataFrame:
        """Uploaded CSV catalogs, one file per row."""
        return self._open("catalog_files", schemas.UPLOADS)

    @cached_property
    def claimed(self) -> DataFrame:
        """Cleaned signups, for jobs that do not need a venue."""
        return cleaning.clean_signups(self.export)

    @cached_property
    def addressed(self) -> DataFrame:
        """Cleaned signups with the normalized email in ``address``."""
        return cleaning.clean_signups(cleaning.add_normalized_email(self.export))

    @cached_property
    def located(self) -> DataFrame:
        """Cleaned signups with their venue."""
        return self.rules.classify(self.claimed)

    @cached_property
    def signups(self) -> DataFrame:
        """Cleaned signups with their venue and shift key."""
        return cleaning.build_match_key(self.claimed, self.rules)

    @cached_property
    def catalog(self) -> DataFrame:
        """The parsed catalog with its shift keys."""
        return prepare_catalog(self.shifts)

    def _open(
        self, name: str, schema: StructType, optional: frozenset[str] = frozenset()
    ) -> DataFrame:
        df = self._spark.read.parquet(f"{self._folder}/{name}.parquet")
        return schemas.conform_to_schema(df, schema, name, optional)
