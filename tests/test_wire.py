"""Tests for publishing, ingesting, parsing and decoding messages. All malformed input is synthetic."""

import datetime as dt
import re
from collections import Counter
from urllib.parse import unquote_to_bytes

import pytest
from pyspark.sql import functions as F

from hitmeter.functions import wire
from hitmeter.operators.admission import parse_requests
from hitmeter.operators.messages import build_key_directory, with_decoded_key
from hitmeter.operators.request_log import REQUIRED_COLUMNS, filter_complete_requests
from hitmeter.plans import messages, messages_sql
from hitmeter.sources import topics
from hitmeter.sources.tables import (
    BROKER_RECORDS,
    LIMIT_CHECKS,
    REQUEST_LOG,
    REQUEST_MESSAGES,
)
from tests.support import (
    assert_matches_sql,
    to_multiset,
    form_encode,
    make_message,
    read_records,
    write_parquet,
    write_tables,
)

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.UTC)
PAYLOAD_CASES = {
    "1000,3": (1000, 3, None),
    "1000,3,x": (1000, 3, None),
    "1000,3,": (1000, 3, None),
    "+1000,-3": (1000, -3, None),
    "1000,000000000000000000000007": (1000, 7, None),
    "-9223372036854775808,9223372036854775807": (-(2**63), 2**63 - 1, None),
    "1000, 3": (None, None, "bad_hits"),
    "1000,3\n": (None, None, "bad_hits"),
    "1000,1.5": (None, None, "bad_hits"),
    "1000,1e3": (None, None, "bad_hits"),
    "1000,３": (None, None, "bad_hits"),
    "1000,": (None, None, "bad_hits"),
    "1000,,3": (None, None, "bad_hits"),
    "1000,9223372036854775808": (None, None, "bad_hits"),
    ",3": (None, None, "bad_time"),
    "-,x": (None, None, "bad_time"),
    "1000": (None, None, "missing_field"),
    "": (None, None, "missing_field"),
    None: (None, None, "null_payload"),
}


def decode_key(key):
    if key.count(":") != 1 or re.search("%(?![0-9A-Fa-f]{2})", key):
        return None, None, "malformed"
    try:
        names = [
            unquote_to_bytes(part.replace("+", " ")).decode() for part in key.split(":")
        ]
    except UnicodeDecodeError:
        return None, None, "malformed"
    return *names, (
        "canonical" if ":".join(map(form_encode, names)) == key else "variant"
    )


def test_payload_grammar(spark):
    rows = [("k", payload) for payload in PAYLOAD_CASES]
    parsed = parse_requests(
        spark.createDataFrame(rows, ["tracking_key", "payload"])
    ).collect()
    assert {
        row.payload: (row.event_ms, row.hits, row.error) for row in parsed
    } == PAYLOAD_CASES


def test_keys_are_form_encoded(spark):
    expected = {
        "a b": "a+b",
        "*~-_.": "*%7E-_.",
        "a:b": "a%3Ab",
        "a+b": "a%2Bb",
        "é": "%C3%A9",
    }
    names_df = spark.createDataFrame([(name,) for name in expected], ["name"])
    keys = names_df.select("name", wire.tracking_key("name", "name")).collect()
    assert dict(keys) == {
        name: f"{encoded}:{encoded}" for name, encoded in expected.items()
    }


def test_parsing_stores_typed_requests_and_quarantines_invalid_messages(
    spark, tmp_path
):
    rows = [
        make_message("k", 5, hits=3),
        (1, 0, 0, "k", "5;3", 5),
        make_message(None, 5),
    ]
    data_dir = write_tables(tmp_path / "data", {REQUEST_MESSAGES: rows})
    messages.parse_requests(spark, data_dir, f"{tmp_path}/out")
    output_path = f"{tmp_path}/out/messages"
    assert to_multiset(
        spark.read.parquet(f"{output_path}/kind=request"), "event_ms", "hits"
    ) == {(5, 3): 1}
    assert to_multiset(
        spark.read.parquet(f"{output_path}/kind=quarantine"), "payload", "error"
    ) == {
        ("5;3", "missing_field"): 1,
        ("5,1", "null_key"): 1,
    }


def test_strict_parsing_fails_only_on_invalid_messages(spark, tmp_path):
    valid_dir = write_tables(
        tmp_path / "clean", {REQUEST_MESSAGES: [make_message("k", 5)]}
    )
    assert messages.parse_requests(spark, valid_dir, strict=True).count() == 1
    for error, invalid_row in {
        "bad_hits": (1, 0, 0, "k", "5,x", 5),
        "null_key": make_message(None, 5),
    }.items():
        invalid_dir = write_tables(
            tmp_path / error, {REQUEST_MESSAGES: [make_message("k", 5), invalid_row]}
        )
        with pytest.raises(Exception, match=f"{error}: key"):
            messages.parse_requests(spark, invalid_dir, strict=True)


def test_key_directory_matches_reference_decoder(spark, data_dir):
    key_counts = Counter(
        row.tracking_key for row in read_records(data_dir, REQUEST_MESSAGES)
    )
    expected = [
        (key, *decode_key(key), n) for key, n in key_counts.items() if key is not None
    ]
    assert to_multiset(messages.decode_tracking_keys(spark, data_dir)) == Counter(
        expected
    )


def test_key_directory_handles_all_pairs_of_edge_case_fragments(spark):
    fragments = ["", "a", "+", " ", "\n", ":", "%", "%4", "%+1", "%-0", "%25", "%3a"]
    fragments += ["é", "%C3", "%A9"]
    fragments += [
        "%EF%BF%BD",
        "%ef%bf",
        "%BD",
        "\ufffd",
        "%ED%A0%80",
        "%C0%80",
        "%F0%9F%98%80",
    ]
    keys = {f"g:{first}{second}" for first in fragments for second in fragments}
    directory_df = build_key_directory(
        spark.createDataFrame([(key,) for key in keys], ["tracking_key"])
    )
    assert to_multiset(directory_df) == Counter(
        (key, *decode_key(key), 1) for key in keys
    )


def test_published_messages_round_trip_to_logged_requests(spark, data_dir):
    published_df = messages.publish_requests(spark, data_dir)
    assert_matches_sql(
        published_df.drop("topic_partition"),
        data_dir,
        messages_sql.ENCODED_REQUESTS_SQL,
    )
    logged_df = filter_complete_requests(REQUEST_LOG.read(spark, data_dir))
    decoded_df = with_decoded_key(parse_requests(published_df))
    assert to_multiset(decoded_df, "request_id", *REQUIRED_COLUMNS) == to_multiset(
        logged_df, "request_id", *REQUIRED_COLUMNS
    )


def test_partitions_are_balanced_and_each_key_maps_to_one_partition(spark, medium_dir):
    assignments = to_multiset(
        messages.publish_requests(spark, medium_dir), "tracking_key", "topic_partition"
    )
    assert len(dict(list(assignments))) == len(assignments)
    keys_per_partition = Counter(partition for _, partition in assignments)
    assert set(keys_per_partition) == set(range(8))
    assert max(keys_per_partition.values()) < 1.5 * min(keys_per_partition.values())


def test_each_site_has_its_own_topic_and_no_row_is_lost(spark, awkward_dir, tmp_path):
    published_df = messages.publish_requests(spark, awkward_dir, str(tmp_path))
    site_topics = to_multiset(
        spark.read.parquet(f"{tmp_path}/topics"), "site", F.lower("topic")
    )
    assert (
        len(site_topics)
        == len({site for site, _ in site_topics})
        == len({topic for _, topic in site_topics})
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").filter(
        F.size("missing") > 0
    )
    assert (
        published_df.count() + quarantined_df.count()
        == REQUEST_LOG.read(spark, awkward_dir).count()
    )


def test_unpublishable_calls_and_group_entries_are_quarantined(spark, tmp_path):
    calls = [
        (1, "c", 9, [None, ("g", None), (None, 1), ("g", 0)]),
        (2, None, 9, [("g", 1)]),
        (3, "c", 9, []),
        (4, "c", 9, None),
    ]
    data_dir = write_tables(tmp_path / "data", {LIMIT_CHECKS: calls * 2})
    published_df = messages.publish_multi_group_calls(
        spark, data_dir, f"{tmp_path}/out"
    )
    assert to_multiset(published_df) == {(1, 3, "g:c", "9,0"): 1}
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/out/quarantine"), "check_id", "error"
    ) == {
        (1, "null_ask"): 1,
        (1, "null_hits"): 1,
        (1, "null_group"): 1,
        (2, "null_client"): 1,
        (3, "no_asks"): 1,
        (4, "no_asks"): 1,
    }


def test_ingested_messages_match_reference_decoder(spark, data_dir):
    def decode_utf8(raw):
        return None if raw is None else raw.decode(errors="replace")

    expected = [
        (
            row.topic_partition,
            row.record_offset,
            decode_utf8(row.key_bytes),
            decode_utf8(row.value_bytes),
            (row.broker_time - EPOCH) // dt.timedelta(milliseconds=1),
        )
        for row in read_records(data_dir, BROKER_RECORDS)
        if row.topic == "usage.requests"
    ]
    assert to_multiset(messages.read_requests(spark, data_dir)) == Counter(expected)


def test_incremental_ingestion_reads_only_new_files(spark, tmp_path):
    table_dir = tmp_path / "broker_records.parquet"
    table_dir.mkdir()

    def ingest(*offsets):
        for offset in offsets:
            record = (offset, "other", 0, b"k", b"1,1", EPOCH)
            write_parquet(
                table_dir / f"{offset}.parquet", BROKER_RECORDS.schema, [record]
            )
        ingested_df = messages.read_requests(
            spark, str(tmp_path), f"{tmp_path}/out", topic="other"
        )
        return sorted(row.message_offset for row in ingested_df.collect())

    assert ingest(1, 2) == [1, 2]
    assert ingest() == [1, 2]
    assert ingest(3) == [1, 2, 3]


def test_messages_round_trip_through_kafka_row_formats(spark):
    sent_df = spark.createDataFrame([("g:%C3%A9", "5,1")], ["tracking_key", "payload"])
    kafka_df = topics.to_kafka_rows(sent_df).withColumns(
        {
            "offset": F.lit(7),
            "partition": F.lit(2),
            "timestamp": F.timestamp_millis(F.lit(6)),
        }
    )
    received_df = topics.decode_records(topics.from_kafka_rows(kafka_df))
    assert to_multiset(received_df) == {(2, 7, "g:%C3%A9", "5,1", 6): 1}
