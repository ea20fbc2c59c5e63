"""Helpers for reading operator input columns and avoiding name collisions with the caller's."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` with nulls replaced by empty strings."""
    return docs.select(doc_id(), text_or_empty())


def with_row_struct(docs: DataFrame) -> DataFrame:
    """Like :func:`select_id_and_text`, but also keep the input row in the struct ``row``."""
    return docs.select(doc_id(), text_or_empty(), struct("*").alias("row"))


def doc_id() -> Column:
    """Return the document id cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return coalesce(col(name).cast("string"), lit("")).alias(name)


def sanitize_utf8(name: str = "text") -> Column:
    """Like :func:`text_or_empty`, but replace invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(text_or_empty(name)).alias(name)
