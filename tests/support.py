"""Helpers for building test inputs and comparing results."""

import re
import uuid
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import quote_plus

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hitmeter.sources import tables

ALL_TABLES = [
    table for table in vars(tables).values() if isinstance(table, tables.Table)
]


def write_parquet(path, schema, rows):
    """Write tuples to a single Parquet file using a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def write_tables(folder, rows_by_table):
    """Write each table to a Parquet file in `folder` and return the directory path."""
    Path(folder).mkdir(exist_ok=True)
    for table, rows in rows_by_table.items():
        write_parquet(f"{folder}/{table.name}.parquet", table.schema, rows)
    return str(folder)


def read_records(data_dir, table):
    """Read an input table's rows as `SimpleNamespace` objects."""
    rows = pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()
    return [SimpleNamespace(**row) for row in rows]


def read_deduplicated_requests(data_dir):
    """Read the request log, deduplicated by `request_id`."""
    return list(
        {
            row.request_id: row for row in read_records(data_dir, tables.REQUEST_LOG)
        }.values()
    )


def fetch_sql_rows(data_dir, query):
    """Run a DuckDB query over the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            path = Path(data_dir) / f"{table.name}.parquet"
            if path.exists():
                connection.read_parquet(str(path)).create_view(table.name)
        return connection.sql(query).to_arrow_table()


def sql_rows(data_dir, query):
    """Return the result of `fetch_sql_rows` as a list of tuples."""
    return [tuple(row.values()) for row in fetch_sql_rows(data_dir, query).to_pylist()]


def to_multiset(df, *columns):
    """Collect a DataFrame's rows into a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_matches_sql(df, data_dir, query):
    """Assert that column names, types and rows match the query, with a tolerance for doubles."""
    actual, expected = df.toArrow(), fetch_sql_rows(data_dir, query)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    exact_columns = [
        field.name for field in actual.schema if field.type != pa.float64()
    ]
    sort_keys = [(name, "ascending") for name in exact_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.schema.names:
        if not actual[name].equals(expected[name]):
            expected_values = expected[name].to_pylist()
            assert actual[name].to_pylist() == (
                expected_values
                if name in exact_columns
                else pytest.approx(expected_values, rel=1e-9)
            ), name


def form_encode(text):
    """URL-encode `text` using the wire format's form encoding."""
    return quote_plus(text, safe="*").replace("~", "%7E")


def parse_payload(text):
    """Parse a payload into `(event_ms, hits)`, or return None if it is invalid."""
    match = re.fullmatch(r"([+-]?[0-9]+),([+-]?[0-9]+)(,.*)?", text or "", re.DOTALL)
    values = match and (int(match[1]), int(match[2]))
    return values if values and all(-(2**63) <= n < 2**63 for n in values) else None


def make_message(
    key, arrival_ms, hits=1, event_ms=None, offset=0, partition=0, receiver=0
):
    """Build a `request_messages` row. Event time defaults to the arrival time."""
    payload = f"{arrival_ms if event_ms is None else event_ms},{hits}"
    return offset, partition, receiver, key, payload, arrival_ms


def make_heartbeat(arrival_ms):
    """Build a heartbeat row that only advances a message stream's clock."""
    return None, None, None, None, None, arrival_ms


def make_log_row(
    request_id, event_ms, hits=1, client="c", group="g", site="hq", address=None
):
    """Build a `request_log` row whose arrival time equals its event time."""
    return request_id, site, group, client, event_ms, hits, event_ms, address


class FileStreamSource:
    """A directory-backed streaming source that tests write to one Parquet file at a time."""

    def __init__(self, spark, folder, table=tables.REQUEST_MESSAGES):
        self.folder = Path(folder)
        self.folder.mkdir()
        self._schema = table.schema
        self.stream = spark.readStream.schema(table.schema).parquet(str(folder))

    def send(self, rows, *queries):
        """Write `rows` to a new file and block until `queries` have processed it."""
        filename = f"{uuid.uuid4().hex}.parquet"
        write_parquet(self.folder / f".{filename}", self._schema, rows)
        (self.folder / f".{filename}").rename(self.folder / filename)
        for query in queries:
            query.processAllAvailable()
