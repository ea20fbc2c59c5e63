"""Filter a large table by a small set of keys without shuffling the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from musterbook.operators.rows import union_by_name
from musterbook.operators.skew import skew_join

BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_FIELD = 16
_SIEVE_WORDS = 2**19


class KeyFilter:
    """A semi-join filter over distinct keys, such as those affected by one batch.

    Spark cannot estimate the size of a derived key set and would shuffle the whole table to join
    it. This class measures the keys and broadcasts them if they fit in ``broadcast_bytes``. In
    either case, a range predicate on the first key column is pushed down so the scan can skip
    old data.
    """

    def __init__(self, keys: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> None:
        first_field = keys.schema[0]
        key_length_sql = f"octet_length(concat_ws('', {', '.join(keys.columns)}))"
        size_bytes, *bounds = keys.selectExpr(
            f"sum({key_length_sql} + {_BYTES_PER_FIELD * len(keys.columns)})",
            f"CAST(min({first_field.name}) AS string)",
            f"CAST(max({first_field.name}) AS string)",
        ).first()
        self._keys = keys
        self._fits = (size_bytes or 0) <= broadcast_bytes
        self._in_range = col(first_field.name).between(
            *(lit(bound).cast(first_field.dataType) for bound in bounds)
        )

    def pick(self, rows: DataFrame, row_id: Sequence[str] | None = None) -> DataFrame:
        """Return the ``rows`` that match a key. ``row_id`` identifies rows for salting."""
        in_range_df = rows.filter(self._in_range)
        if self._fits:
            return in_range_df.join(
                broadcast(self._keys), self._keys.columns, "left_semi"
            )
        return skew_join(
            in_range_df, self._keys, self._keys.columns, "left_semi", row_id
        )


def bitmap_prefilter(
    rows: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return all ``rows`` that match ``keys``, plus all rows of any false-positive keys.

    Keys are hashed into a bounded-size bitmap that can be broadcast regardless of the key count.
    With ``left_anti``, returns the remaining rows, which are guaranteed not to match.
    """
    hash_sql = f"xxhash64({', '.join(keys.columns)})"
    word_index = f"pmod({hash_sql} >> 6, {_SIEVE_WORDS})"
    bit_index = f"CAST({hash_sql} & 63 AS int)"
    bitmap = keys.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or(shiftleft(1L, {bit_index})) AS _bits")
    )
    is_bit_set = expr(f"{word_index} = _word AND getbit(_bits, {bit_index}) = 1")
    return rows.join(broadcast(bitmap), is_bit_set, how)


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Perform an exact anti-join, shuffling only the ``rows`` that may match ``keys``."""
    false_positives = bitmap_prefilter(rows, keys).join(keys, keys.columns, "left_anti")
    return union_by_name(bitmap_prefilter(rows, keys, "left_anti"), false_positives)
