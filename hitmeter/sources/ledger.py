"""A persisted daily usage ledger, updated incrementally as late requests arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmeter.files import overwrite_partitions
from hitmeter.functions.ticks import utc_date
from hitmeter.operators.request_log import (
    PAIR_COLUMNS,
    filter_incomplete_requests,
    get_valid_requests,
)
from hitmeter.scratch import materialize
from hitmeter.sources.versioned import VersionedTable

LEDGER_KEY = ("usage_date", *PAIR_COLUMNS)
LEDGER_SCHEMA = (
    "usage_date DATE, request_group STRING, client STRING, requests BIGINT, hits BIGINT, "
    "first_load INT, last_load INT"
)


class UsageLedger:
    """Requests and hits per UTC date, request group and client, built from numbered loads.

    Loads may arrive in any order. All duplicates of a request must be in the same load.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, f"{path}/ledger", LEDGER_SCHEMA, LEDGER_KEY)
        self.quarantine_path = f"{path}/quarantine"

    def read(self) -> DataFrame:
        """Read the ledger, including the first and last load that contributed to each row."""
        return self._table.read()

    def merge(self, request_log: DataFrame, load_id: int) -> bool:
        """Merge a request log load. If it was already merged, do nothing and return False.

        Only the dates present in the load are merged, and only changed rows are written.
        """
        merged_load_ids = self._table.note() or []
        if load_id in merged_load_ids:
            return False
        incomplete = filter_incomplete_requests(request_log).withColumn(
            "load", F.lit(load_id)
        )
        overwrite_partitions(incomplete, self.quarantine_path, "load")

        totals = (
            get_valid_requests(request_log)
            .groupBy(utc_date("event_ms").alias("usage_date"), *PAIR_COLUMNS)
            .agg(F.count("*").alias("new_requests"), F.sum("hits").alias("new_hits"))
        )
        totals = materialize(totals)
        existing = self.read().join(
            totals.select("usage_date").distinct(), "usage_date", "semi"
        )
        merged = totals.join(existing, list(LEDGER_KEY), "left").select(
            *LEDGER_KEY,
            (F.zeroifnull("requests") + F.col("new_requests")).alias("requests"),
            (F.zeroifnull("hits") + F.col("new_hits")).alias("hits"),
            F.least("first_load", F.lit(load_id)).alias("first_load"),
            F.greatest("last_load", F.lit(load_id)).alias("last_load"),
        )
        clustered = merged.hint("rebalance", "usage_date").sortWithinPartitions(
            "usage_date"
        )
        self._table.upsert(clustered, note=[*merged_load_ids, load_id])
        return True
