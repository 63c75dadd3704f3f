"""Test helpers for generating and querying synthetic corpora."""

import random
import zlib
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"
VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"
SYLLABLES = "ba de ki lo mu na pe ri so tu vé zö".split()


def generate_words(rng, count):
    """Generate `count` synthetic words from random syllables."""
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed, count):
    """Generate deterministic synthetic text with `count` words."""
    return " ".join(generate_words(random.Random(seed), count))


def read_table_rows(data_dir, name):
    """Read a Parquet table from `data_dir` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def get_fold(doc_id, num_folds):
    """Return the fold that the jobs assign to a document."""
    return zlib.crc32(str(doc_id).encode()) % num_folds


def run_sql(data_dir, statement):
    """Run a DuckDB query on the corpus tables in `data_dir` and return the sorted rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.read_parquet(str(path)).create_view(name)
        return sorted(connection.sql(statement).fetchall())
