"""Split CSV files into records and fields using Spark's regular expression functions.

Spark's CSV source is unsuitable for these files. It applies the first file's header to every file,
rewrites line breaks inside quotes, and cannot split multiline files. Here a comma separates
fields, double quotes enclose commas and line breaks, ``""`` is an escaped quote, and a record ends
in LF, CRLF or CRCRLF. Empty lines are not records.

All files are read as lines, regardless of size. Each line preserves, toggles or resets the quote
state. Running aggregates then give the state at every line break, which determines which lines
belong to the same record.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_replace,
)

from musterbook.operators.ordering import max_before, add_running_aggregates, sum_before
from musterbook.scratch import stage_table

_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_QUOTE}")?+[^,]*+'
_ENDS_IN_QUOTES = rf'\A(?:(?:{_OPEN_QUOTE}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE}\z'


def split_fields(record: Column | str) -> Column:
    """Split a record into fields, preserving their quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)


def unquote_sql(field: str) -> str:
    """Return a SQL expression that unquotes and unescapes a field."""
    return f"""IF({field} LIKE '"%"',
        replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def strip_bom(column: str) -> Column:
    """Remove a leading byte order mark."""
    return regexp_replace(column, r"\A\x{FEFF}", "")


def stage_lines(lines: DataFrame) -> DataFrame:
    """Stage ``file, block, line`` rows with stable ids. Input must be ordered within each block.

    This is the only materialized copy of the text. Invalid UTF-8 bytes become U+FFFD.
    """
    return stage_table(
        lines.withColumn("line", make_valid_utf8("line")).withColumns(
            {
                "line_id": monotonically_increasing_id(),
                "bytes": octet_length("line") + 1,
                "opens": strip_bom("line").rlike(_ENDS_IN_QUOTES),
                "stays_open": concat(lit('"'), "line").rlike(_ENDS_IN_QUOTES),
                "empty": strip_bom("line").rlike(r"\A\r{0,2}\z"),
            }
        )
    )


def assign_record_numbers(staged: DataFrame) -> DataFrame:
    """Add a zero-based ``record_no`` and an ``ends_record`` flag, dropping unquoted empty lines."""
    reset_state = "struct(block, line_id, CAST(opens AS int) + flips AS state)"
    in_quotes = "(coalesce(last_reset.state, 0) + flips) % 2 = 1"
    starts_record = f"IF({in_quotes} OR empty, 0, 1)"
    with_state = add_running_aggregates(
        staged,
        ["file"],
        ["block", "line_id"],
        {"flips": sum_before("CAST(opens AND NOT stays_open AS int)")},
        {"last_reset": max_before(f"IF(opens = stays_open, {reset_state}, NULL)")},
        {"started": sum_before(starts_record)},
        row_id=["line_id"],
    )
    return with_state.filter(f"{in_quotes} OR NOT empty").selectExpr(
        *staged.columns,
        f"started + {starts_record} - 1 AS record_no",
        f"NOT IF({in_quotes}, stays_open, opens) AS ends_record",
    )


def assemble_records(lines: DataFrame, *keys: str) -> DataFrame:
    """Group lines by ``keys`` and concatenate each group, in order, into one ``record``."""
    record_expr = "array_join(sort_array(collect_list(struct(block, line_id, line))).line, chr(10))"
    return lines.groupBy(*keys).agg(
        expr(rf"regexp_replace({record_expr}, r'\r{{1,2}}\z', '') AS record")
    )
