"""Helpers for partition sizing, broadcast joins and hot key salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmeter.scratch import materialize_with_metrics

MAX_BROADCAST_ROWS = 400_000
TASKS_PER_CORE = 4
REPEATS_PER_RUN = 8_192


def choose_partition_count(spark: SparkSession, groups: int | None = None) -> int:
    """Choose a partition count for compute-heavy stages that must not be coalesced by size."""
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    return num_partitions if groups is None else max(1, min(num_partitions, groups))


def materialize_for_join(keys: DataFrame) -> DataFrame:
    """Materialize a narrow table of fixed-width columns before joining it with text data.

    Tables with at most `MAX_BROADCAST_ROWS` rows are broadcast to avoid shuffling the text.
    Larger tables use a regular shuffle join.
    """
    materialized, metrics = materialize_with_metrics(keys, count=F.count("*"))
    return (
        F.broadcast(materialized)
        if metrics["count"] <= MAX_BROADCAST_ROWS
        else materialized
    )


def salt_hot_keys(
    rows: DataFrame, crowds: DataFrame, key: str, also: Sequence[str] = ()
) -> DataFrame:
    """Salt the hash column `key` so that each row with a key in `crowds` gets a unique hash.

    Identical rows are counted before the shuffle, then numbered in chunks distributed across all
    tasks. Unlike random salting, this produces the same hashes when a task is retried. Distinct
    rows that share a `key` must differ in the columns listed in `also`.
    """
    crowds = materialize_for_join(crowds.select(key))
    start = F.col("_first")
    end = F.least("_repeats", start + REPEATS_PER_RUN - 1)
    salted = (
        rows.join(crowds, key, "semi")
        .groupBy(rows.columns)
        .agg(F.count("*").alias("_repeats"))
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(1), "_repeats", F.lit(REPEATS_PER_RUN))),
        )
        .repartition(choose_partition_count(rows.sparkSession), key, start)
        .withColumn("_number", F.explode(F.sequence(start, end)))
        .withColumn(key, F.xxhash64(key, *also, "_number"))
    )
    return salted.select(rows.columns).unionByName(rows.join(crowds, key, "anti"))
