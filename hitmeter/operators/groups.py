"""Add group-level aggregates to every row, using salting to handle skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# An aggregate function that can also merge its own partial results, such as sum, min or max.
Aggregate = Callable[[Column | str], Column]

MIN_SALTS = 32


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    aggregations: Mapping[str, tuple[Aggregate, Column | str]],
) -> DataFrame:
    """Add a column for each of `aggregations`, computed over rows with the same non-null `keys`.

    A window over the keys would put a whole group in one task. So would a join with the
    aggregated table, because Spark cannot split a skewed join that reuses an aggregation's shuffle.
    Instead, each group is salted on `salt_by`, and only its partial aggregates share a task.
    """
    num_salts = max(MIN_SALTS, df.sparkSession.sparkContext.defaultParallelism)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
    group_window = Window.partitionBy(*keys)
    group_totals = salted.groupBy(*keys, "_salt").agg(
        *(
            aggregate(aggregate(column)).over(group_window).alias(name)
            for name, (aggregate, column) in aggregations.items()
        )
    )
    return salted.join(group_totals, [*keys, "_salt"]).drop("_salt")
