"""Sequential scans for greedy algorithms; the only place where Python processes rows in order."""

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_ROWS = 10_000


def scan_in_order(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    scan_func: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``scan_func`` to each group's sorted rows, for logic that aggregates cannot express.

    ``scan_func`` receives the columns not in ``group_cols`` as tuples, sorted with nulls first,
    and yields tuples that match ``schema``.

    Spark handles sorting and spilling; rows are streamed and never collected. Each group still
    runs in a single task, so callers must first reduce it to a size independent of the export's.
    """
    num_keys = len(group_cols)
    keys_first_df = df.select(
        *group_cols, *(name for name in df.columns if name not in group_cols)
    )
    output_schema = StructType(
        [*keys_first_df.schema[:num_keys], *StructType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)
    # Pickle the function by value so that executors do not need this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[scan_func.__module__])

    def scan_partition(batches):
        rows = chain.from_iterable(
            zip(*(column.to_pylist() for column in batch.columns)) for batch in batches
        )
        output_rows = (
            key + output
            for key, group_rows in groupby(rows, key=lambda row: row[:num_keys])
            for output in scan_func(row[num_keys:] for row in group_rows)
        )
        while chunk := list(islice(output_rows, _BATCH_ROWS)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    sorted_df = keys_first_df.repartition(*group_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )
    return sorted_df.mapInArrow(scan_partition, output_schema)
