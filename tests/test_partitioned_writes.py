"""Tests for writing tables partitioned by a column."""

import pyarrow as pa

from hitmeter.files import write_and_read
from tests.support import to_multiset


def test_task_opens_partition_files_before_consuming_all_rows(spark, tmp_path):
    def with_file_count(batches):
        for batch in batches:
            file_count = len(list(tmp_path.rglob("*.parquet")))
            yield batch.append_column("begun", pa.repeat(file_count, len(batch)))

    df = spark.range(2_000_000, numPartitions=1).selectExpr("id % 2 AS site")
    instrumented_df = df.mapInArrow(with_file_count, "site BIGINT, begun BIGINT")
    written_df = write_and_read(instrumented_df, f"{tmp_path}/table", "site")
    assert tuple(written_df.selectExpr("count(*)", "max(begun)").first()) == (
        2_000_000,
        2,
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_preserves_rows_when_partitions_exceed_concurrent_writer_limit(spark, tmp_path):
    df = spark.range(200, numPartitions=1).selectExpr("id", "id % 40 AS site")
    assert to_multiset(write_and_read(df, f"{tmp_path}/table", "site")) == to_multiset(
        df
    )
