"""Input table schemas, CSV header mappings and shared key columns."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Composite key for a shift. End time is not part of the key.
SHIFT_KEY = ("shift_date", "start_min", "location_key", "task_key")
# Identifies a venue on a given day.
VENUE_DAY_KEY = ("shift_date", "location_key")
# Identifies a task at a venue, regardless of date or time.
VENUE_TASK_KEY = ("location_key", "task_key")
# Composite key for a person. All columns must match exactly.
PERSON_KEY = ("email", "who", "first_name", "last_name")

# Maps column names to CSV headers in the signup site's export.
SIGNUP_HEADERS = {
    "task": "Task",
    "description": "Desc",
    "quantity": "Quantity",
    "shift_date": "Date",
    "start_time": "Start Time",
    "end_time": "End Time",
    "hours": "Hours tracking",
    "who": "Who",
    "email": "Email",
    "first_name": "First Name",
    "last_name": "Last Name",
    "spots_claimed": "Spots/Items",
    "assigners": "Assigner(s)",
    "requester": "Requester",
    "comment": "Comment",
    "phone": "Phone",
    "shirt_size": "Shirt size",
    "signup_raw": "Signup Time (GMT)",
    "checkin_raw": "Check-in Time (GMT)",
}
OPTIONAL_SIGNUP_COLUMNS = frozenset(
    {"description", "quantity", "assigners", "requester", "phone", "checkin_raw"}
)

# Maps column names to CSV headers in the coordinators' shift catalog.
CATALOG_HEADERS = {
    "task": "Task",
    "location": "Job Location",
    "shift_date": "Date",
    "start_time": "Start Time",
    "end_time": "End Time",
    "spots": "Spots",
    "duration": "Duration",
    "website_updated": "website updated",
}
OPTIONAL_CATALOG_COLUMNS = frozenset({"duration", "website_updated"})


def table_schema(*names: str, **types: DataType) -> StructType:
    """Build a schema from column names, using ``StringType`` unless overridden in ``types``."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names]
    )


_SIGNUP_TYPES = {
    "src_ord": LongType(),
    "hours": DoubleType(),
    "spots_claimed": IntegerType(),
}

SIGNUPS = table_schema("src_ord", *SIGNUP_HEADERS, **_SIGNUP_TYPES)
SHIFTS = table_schema(
    "src_ord", *CATALOG_HEADERS, src_ord=LongType(), spots=IntegerType()
)
VENUE_RULES = table_schema("rule_no", "keyword", "location", rule_no=LongType())
SHIFT_SHEET = table_schema("sheet_row", *CATALOG_HEADERS, sheet_row=LongType())
UPLOADS = table_schema("file_id", "file_name", "content", file_id=LongType())
SIGNUP_CHANGES = table_schema(
    "change_id",
    "src_ord",
    "change_kind",
    "changed_at",
    *SIGNUP_HEADERS,
    change_id=LongType(),
    changed_at=TimestampType(),
    **_SIGNUP_TYPES,
)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    table_name: str,
    optional_columns: Collection[str] = (),
) -> DataFrame:
    """Select and cast the columns of ``df`` by name to match ``schema``.

    Extra columns are dropped. Missing optional columns and values that cannot be cast become
    null. Missing required columns raise ``MissingColumnsError``.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    missing = [
        name
        for name in schema.names
        if name not in actual_types and name not in optional_columns
    ]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )
    if list(actual_types.items()) == [(field.name, field.dataType) for field in schema]:
        return df

    def build_cast_expr(field: StructField) -> str:
        source = field.name if field.name in actual_types else "NULL"
        return f"try_cast({source} AS {field.dataType.simpleString()}) AS {field.name}"

    return df.selectExpr(*map(build_cast_expr, schema))
