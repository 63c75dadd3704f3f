"""Tests that table writes are atomic, idempotent and limited to the affected data."""

import datetime as dt
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hitmeter import scratch
from hitmeter.files import Folder, Journal
from hitmeter.functions.ticks import DAY_MS, midnight_ms
from hitmeter.plans import metering, store
from hitmeter.sources.change_log import DatedChangeLog
from hitmeter.sources.ledger import UsageLedger
from hitmeter.sources.tables import COUNTER_STORE, COUNTER_WRITES, REQUEST_LOG
from hitmeter.sources.versioned import VersionedTable
from tests.support import to_multiset, make_log_row

DATE = dt.date(2025, 3, 4)
MIDNIGHT_MS = midnight_ms(DATE)


def get_parquet_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def inject_failure(column):
    return F.when(F.xxhash64(column) % 5 == 0, F.raise_error("disk full")).otherwise(
        F.col(column)
    )


def test_scratch_tables_are_written_to_shared_folder(spark):
    shared_folder = spark.conf.get(scratch.SHARED_FOLDER_SETTING)
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(shared_folder in path for path in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_journal_rejects_conflicting_append(spark, tmp_path):
    first_writer = Journal(spark, str(tmp_path))
    second_writer = Journal(spark, str(tmp_path))
    assert first_writer.last() == {}
    for number in range(11):
        first_writer.append({"number": number})
    assert second_writer.last() == {"number": 10}
    second_writer.append({"number": 11})
    with pytest.raises(OSError):
        first_writer.append({"number": -1})
    assert first_writer.last() == {"number": 11}


def test_existing_output_is_not_overwritten(spark, small_dir, tmp_path):
    store.compact_counter_log(spark, small_dir, str(tmp_path))
    mtimes_before = get_parquet_mtimes(tmp_path)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        store.compact_counter_log(spark, small_dir, str(tmp_path))
    assert get_parquet_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize("max_parts", [1, 2, 32])
def test_upsert_resolves_conflicts_by_precedence_then_write_order(
    spark, tmp_path, max_parts
):
    schema = "key STRING, rank INT, value STRING"
    table = VersionedTable(spark, str(tmp_path), schema, ["key"], ["rank"], max_parts)
    assert table.read().count() == 0
    table.upsert(spark.createDataFrame([("a", 2, "first"), ("b", 2, "first")], schema))
    snapshot_df = table.read()
    for row in [
        ("a", 1, "lower"),
        ("b", 2, "tied"),
        (None, 0, "new"),
        ("a", None, "none"),
    ]:
        table.upsert(spark.createDataFrame([row], schema))
    assert set(to_multiset(table.read())) == {
        ("a", 2, "first"),
        ("b", 2, "tied"),
        (None, 0, "new"),
    }
    assert to_multiset(snapshot_df, "value") == {("first",): 2}
    assert len({Path(path).parent for path in table.read().inputFiles()}) <= max_parts


def test_write_amplification_stays_bounded_as_table_grows(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id BIGINT", ["id"], max_parts=4)
    for row_id in range(40):
        table.upsert(spark.range(row_id, row_id + 1, numPartitions=1))
    assert sorted(to_multiset(table.read())) == [(row_id,) for row_id in range(40)]
    all_parts_df = spark.read.option("recursiveFileLookup", True).parquet(
        f"{tmp_path}/parts"
    )
    assert all_parts_df.count() < 5 * 40


def test_file_count_stays_bounded_over_many_batches(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id BIGINT", ["id"])
    peak_file_count = 0
    for batch_id in range(200):
        table.upsert(spark.range(batch_id % 7, batch_id % 7 + 1, numPartitions=1))
        peak_file_count = max(
            peak_file_count,
            len(get_parquet_mtimes(tmp_path)) + len(list(tmp_path.rglob("*.json"))),
        )
    assert table.read().count() == 7
    assert peak_file_count <= 64 + 32 + 8


def test_folder_rolls_back_only_its_own_writes(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    other_folder = Folder(spark, str(tmp_path))
    folder.write_text("ours", "")
    other_folder.write_text("theirs, with a comma", "")
    for name in ("ours", "theirs, with a comma", "."):
        folder.take_back(name)
    assert folder.names() == ["theirs, with a comma"]


def test_merge_counter_writes_is_idempotent(spark, awkward_dir, tmp_path):
    first_result = to_multiset(
        store.merge_counter_writes(spark, awkward_dir, str(tmp_path))
    )
    assert (
        to_multiset(store.merge_counter_writes(spark, awkward_dir, str(tmp_path)))
        == first_result
    )


def test_sweep_removes_purged_documents_and_preserves_the_rest(
    spark, awkward_dir, tmp_path
):
    purged_df = store.sweep_counter_store(spark, awkward_dir, str(tmp_path)).filter(
        "purged"
    )
    retained_df = COUNTER_STORE.read(spark, awkward_dir).join(
        purged_df, "doc_id", "anti"
    )
    assert purged_df.count() and retained_df.count()
    assert to_multiset(spark.read.parquet(f"{tmp_path}/store")) == to_multiset(
        retained_df
    )


def test_ledger_merges_late_loads_and_skips_duplicate_loads(spark, tmp_path):
    def merge_load(load_id, *rows):
        log_df = spark.createDataFrame(list(rows), REQUEST_LOG.schema)
        return UsageLedger(spark, str(tmp_path)).merge(log_df, load_id)

    late_rows = [
        make_log_row(3, MIDNIGHT_MS - 1, -2),
        make_log_row(4, MIDNIGHT_MS, 7),
        make_log_row(5, MIDNIGHT_MS, client=None),
    ]
    assert merge_load(2, *late_rows)
    assert merge_load(
        1,
        make_log_row(1, MIDNIGHT_MS - 9, 5),
        make_log_row(1, MIDNIGHT_MS - 9, 5),
        make_log_row(2, 0, client=""),
    )
    assert not merge_load(2, *late_rows)
    assert merge_load(3)
    ledger = UsageLedger(spark, str(tmp_path))
    assert to_multiset(ledger.read()) == {
        (dt.date(1970, 1, 1), "g", "", 1, 1, 1, 1): 1,
        (DATE - dt.timedelta(1), "g", "c", 2, 3, 1, 2): 1,
        (DATE, "g", "c", 1, 7, 2, 2): 1,
    }
    assert to_multiset(
        spark.read.parquet(ledger.quarantine_path), "request_id", "load"
    ) == {(5, 2): 1}


def test_rebuild_overwrites_only_target_date_partition(spark, tmp_path):
    def make_log_df(*rows):
        return spark.createDataFrame(list(rows), REQUEST_LOG.schema)

    boundary_rows = [
        make_log_row(1, MIDNIGHT_MS - 28_000, client="zero"),
        make_log_row(2, MIDNIGHT_MS - 1),
    ]
    boundary_rows.append(make_log_row(3, MIDNIGHT_MS + DAY_MS - 2_001))
    corrected_df = make_log_df(*boundary_rows, make_log_row(5, MIDNIGHT_MS + 120_000))
    change_log = DatedChangeLog(spark, f"{tmp_path}/a")
    expected_log = DatedChangeLog(spark, f"{tmp_path}/b")
    change_log.build(make_log_df(*boundary_rows, make_log_row(4, MIDNIGHT_MS + 60_000)))
    mtimes_before = get_parquet_mtimes(tmp_path / "a")
    change_log.rebuild(corrected_df, DATE)
    expected_log.build(corrected_df)

    assert to_multiset(change_log.read()) == to_multiset(expected_log.read())
    modified_partitions = {
        path.parent.name
        for path, _ in mtimes_before.items()
        ^ get_parquet_mtimes(tmp_path / "a").items()
    }
    assert modified_partitions == {f"tick_date={DATE}"}
    with pytest.raises(ValueError, match="nothing for 2025-03-04"):
        change_log.rebuild(make_log_df(), DATE)
    assert to_multiset(change_log.read()) == to_multiset(expected_log.read())


def test_backfill_quarantines_incomplete_rows(spark, awkward_dir, tmp_path):
    metering.backfill_counter_log(spark, awkward_dir, str(tmp_path), rebuild=None)
    log_df = REQUEST_LOG.read(spark, awkward_dir).drop("source_addr")
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert to_multiset(quarantined_df, *log_df.columns) == to_multiset(
        log_df
    ) - to_multiset(log_df.dropna())


def test_reports_site_status_and_partitions_changes_by_site(
    spark, awkward_dir, tmp_path
):
    metering.meter_sites_from_settings(spark, awkward_dir, str(tmp_path))
    report_df = spark.read.parquet(f"{tmp_path}/sites")
    assert set(
        to_multiset(report_df.filter("status <> 'running'"), "site", "status", "reason")
    ) == {
        ("annex", "refused", "the window is not a multiple of the slide"),
        ("kiosk", "refused", "the window is shorter than a second"),
        ("retired", "refused", "the slide is not positive"),
        ("standby", "refused", "the slide differs from the batch interval"),
        ("pop-up", "unconfigured", "the site has no settings"),
    }
    changes_df = spark.read.parquet(f"{tmp_path}/changes")
    label_site_pairs = to_multiset(
        changes_df, "site_label", F.substring_index("doc_id", ":", -1)
    )
    assert len(label_site_pairs) == len({label for label, _ in label_site_pairs}) == 5
