"""Sequential scans for the few rules where each row depends on the previous row's result."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 2_048


def scan_partitions(
    df: DataFrame, scan_fn: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through `scan_fn`, which consumes and yields tuples.

    The input must not contain nulls. Rows are transferred to and from Python in Arrow batches,
    so a full partition is never held in memory.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = scan_fn(
            row
            for batch in batches
            for row in zip(
                *(column.to_numpy(zero_copy_only=False).tolist() for column in batch)
            )
        )
        while chunk := list(islice(output_rows, ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)
