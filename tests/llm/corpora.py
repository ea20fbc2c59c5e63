"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.compare import values

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    """row digest document shard winner place found size ids serial start words score
    set_key group_size lang_pred copy side page""".split()
)


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnoprstuéß"
) -> str:
    """Generate random words. Texts from different seeds share no long word sequence."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def edge_case_documents() -> list[tuple]:
    """Return null, empty, blank, duplicate and very long texts with null, duplicate and extreme ids."""
    duplicate_text = random_text(900, 40)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, "\x00 語 🙂\xa0 x"),
        (9005, duplicate_text),
        (9005, duplicate_text),
        (9005, random_text(901, 30)),
        (None, duplicate_text),
        (None, random_text(902, 30)),
        (-(2**63), random_text(903, 30)),
        (2**63 - 2, random_text(903, 30)),
        (9006, random_text(904, 60_000)),
    ]


def table(spark: SparkSession, rows: list[tuple], **types: str) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose column name collisions."""
    schema = pa.schema(
        {name: pa.type_for_alias(type_alias) for name, type_alias in types.items()}
    )
    arrow_table = pa.Table.from_pylist([dict(zip(types, row)) for row in rows], schema)
    extra_columns = {
        name: lit("mine")
        for name in [*CONFLICTING_COLUMNS, "odd.name"]
        if name not in types
    }
    return spark.createDataFrame(arrow_table).repartition(3).withColumns(extra_columns)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a :func:`table` from ``(doc_id, text)`` rows."""
    return table(spark, rows, doc_id="int64", text="string")


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    return Counter(values(df, *columns))


def ascii_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return (text or "").encode().lower().split()


def id_sort_key(doc_id: int | None) -> tuple:
    """Return a key that sorts ids in ascending order with nulls last."""
    return doc_id is None, doc_id or 0
