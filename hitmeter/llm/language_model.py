"""Text scoring with an unpruned n-gram model trained on the corpus itself.

The model grows with the corpus, so it stays distributed. Texts are partitioned into blocks. Each
block sends its distinct n-grams and local training counts to the shards that own them, and
receives the corpus totals. It then builds only the states and arcs reachable from its texts, and
traverses them. Each block sends an n-gram once, regardless of its frequency.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from hitmeter.llm import varints
from hitmeter.llm.arrays import (
    sizes_to_offsets,
    extend_hash,
    concat_ranges,
    find_run_starts,
)
from hitmeter.llm.backoff_automaton import (
    END_TOKEN,
    BackoffAutomaton,
    NGrams,
    Smoothing,
)
from hitmeter.llm.partitioning import choose_partition_count, salt_hot_keys
from hitmeter.llm.texts import Words, map_texts
from hitmeter.scratch import materialize_with_metrics

BLOCK_TOKENS = 750_000
# Duplicates of a row go to the same block unless they would exceed this fraction of it.
HOT_KEY_SHARE = 1 / 8
# Higher-order n-grams are keyed by fingerprint, with this many possible values per corpus token.
# This keeps the collision rate below one per million lookups at any corpus size.
FINGERPRINTS_PER_TOKEN = 1_000_000
MIN_FINGERPRINTS = 2**46

MESSAGE_SCHEMA = "block BIGINT, order INT, shard BIGINT"
SCORES_SCHEMA = (
    "doc_id BIGINT, trains BOOLEAN, n_tokens BIGINT, n_known BIGINT, score DOUBLE, "
    "log_counts DOUBLE, vocabulary_share DOUBLE"
)


def score_texts(
    documents: DataFrame,
    trains: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Train on the rows (`doc_id`, `text`) where `trains` is true, then score all rows.

    Texts are ASCII-lowercased, split on ASCII whitespace, and terminated with an end token.
    Each output row has `doc_id`, `trains`, `n_tokens`, `n_known` (tokens seen in training), the
    corpus-wide `train_tokens`, and two log10 probabilities: `base_score` under a unigram model
    with add-one smoothing, and `score` under the n-gram model.

    Null text is treated as empty and has only the end token. Duplicate rows are all counted and
    scored, null ids are preserved, and other columns are ignored. If there are no training rows,
    every token is out of vocabulary.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = documents.sparkSession
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    df = documents.select(doc_id, trains.eqNullSafe(True).alias("trains"), "text")
    df, num_blocks, total_tokens, train_tokens = Corpus.in_blocks(df, block_tokens)
    divisor = max(
        1, 2**64 // max(MIN_FINGERPRINTS, total_tokens * FINGERPRINTS_PER_TOKEN)
    )
    model = _ModelConfig(
        order, smoothing, train_tokens, math.ceil(num_blocks / 2), divisor
    )

    def repartition_by(input_df: DataFrame, *keys: str) -> DataFrame:
        return input_df.repartition(
            choose_partition_count(spark, 4 * num_blocks), *keys
        )

    # Both passes over the texts reuse this shuffle, whose size is dominated by the text column.
    texts = repartition_by(
        df.withColumn("text", map_texts(_compress_texts, "BINARY", "text")), "block"
    )

    def group_by_block(input_df: DataFrame) -> GroupedData:
        return input_df.toDF(*input_df.columns).groupBy("block")

    local_counts = group_by_block(texts).applyInArrow(
        lambda block: model.ask(block),
        f"{MESSAGE_SCHEMA}, size BIGINT, keys BINARY, counts BINARY",
    )
    global_counts = (
        repartition_by(local_counts, "order", "shard")
        .groupBy("order", "shard")
        .applyInArrow(_aggregate_shard_counts, f"{MESSAGE_SCHEMA}, counts BINARY")
    )
    scored_df, metrics = materialize_with_metrics(
        group_by_block(texts)
        .cogroup(group_by_block(repartition_by(global_counts, "block")))
        .applyInArrow(lambda block, totals: model.score(block, totals), SCORES_SCHEMA),
        # Each of a word's c training occurrences adds 1/c, so the sum is the vocabulary size.
        vocabulary=F.zeroifnull(F.sum("vocabulary_share")),
    )
    log_total = math.log10(train_tokens + round(metrics["vocabulary"]) + 1)
    return scored_df.select(
        "doc_id",
        "trains",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * log_total).alias("base_score"),
        "score",
    )


class Corpus(NamedTuple):
    """A DataFrame of `block`, `doc_id`, `trains` and `text`, with its block and token counts."""

    rows: DataFrame
    blocks: int
    tokens: int
    train_tokens: int

    @classmethod
    def in_blocks(cls, df: DataFrame, block_tokens: int) -> Corpus:
        """Hash whole texts into blocks of about `block_tokens`, salting heavily duplicated rows."""
        df = df.withColumn("lot", F.xxhash64("doc_id", "text"))
        token_count = map_texts(
            lambda texts: pa.array(Words.of(texts).counts + 1), "BIGINT", "text"
        )
        is_hot_key = (F.count("*") > 1) & (
            F.sum("length") > HOT_KEY_SHARE * block_tokens
        )
        key_stats, metrics = materialize_with_metrics(
            df.select("lot", "trains", token_count.alias("length"))
            .groupBy("lot", "trains")
            .agg(F.sum("length").alias("tokens"), is_hot_key.alias("is_crowd")),
            tokens=F.zeroifnull(F.sum("tokens")),
            train_tokens=F.zeroifnull(F.sum(F.when(F.col("trains"), F.col("tokens")))),
            crowds=F.count_if("is_crowd"),
        )
        if metrics["crowds"]:
            df = salt_hot_keys(df, key_stats.filter("is_crowd"), "lot")
        num_blocks = max(1, math.ceil(metrics["tokens"] / block_tokens))
        assigned_df = df.select(
            F.pmod("lot", F.lit(num_blocks)).alias("block"), "doc_id", "trains", "text"
        )
        return cls(assigned_df, num_blocks, metrics["tokens"], metrics["train_tokens"])


def _compress_texts(texts: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        map(compress, texts.cast(pa.large_binary()).to_pylist()), pa.binary()
    )


class _TokenStream:
    """A block's texts as one stream of hashed tokens, with an end token before the first text."""

    def __init__(self, block: pa.Table) -> None:
        raw = map(zstandard.ZstdDecompressor().decompress, block["text"].to_pylist())
        words = Words.of(
            pc.ascii_lower(pa.array(raw, pa.large_binary()).view(pa.large_string()))
        )
        self.lengths = words.counts + 1
        # The end token has the smallest possible hash, so it is assigned the first token id.
        self.hashes = np.insert(
            words.hashes(), sizes_to_offsets(words.counts), END_TOKEN
        )
        self.trains = np.append(
            False, np.repeat(block["trains"].to_numpy(), self.lengths)
        )

    def n_grams(
        self, order: int, divisor: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the n-gram end positions and keys for each order from 1 to `order`."""
        text_positions = np.append(-1, concat_ranges(0, self.lengths))
        keys = self.hashes
        for length in range(1, order + 1):
            if length > 1:
                keys = extend_hash(np.roll(keys, 1), self.hashes) // np.uint64(divisor)
            ends = np.flatnonzero(text_positions >= length - 2)
            yield ends, keys[ends]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-position values over the tokens of each text."""
        return np.add.reduceat(values[1:], sizes_to_offsets(self.lengths)[:-1])


@dataclass(frozen=True)
class _ModelConfig:
    """Model settings shared by all tasks. A fingerprint is a 64-bit hash divided by `divisor`."""

    order: int
    smoothing: Smoothing
    train_tokens: int
    shards: int
    divisor: int

    def ask(self, block: pa.Table) -> pa.Table:
        """Return a block's distinct n-grams and training counts, one row per order and shard."""
        stream, messages = _TokenStream(block), []
        for order, (ends, keys) in enumerate(
            stream.n_grams(self.order, self.divisor), 1
        ):
            unique_keys, counts = np.unique(keys, return_counts=True)
            held_out_keys, held_out_counts = np.unique(
                keys[~stream.trains[ends]], return_counts=True
            )
            counts[np.searchsorted(unique_keys, held_out_keys)] -= held_out_counts
            max_key = (2**64 - 1) // (self.divisor if order > 1 else 1)
            shards = (unique_keys // np.uint64(max_key // self.shards)).astype(np.int64)
            shard_starts = find_run_starts(shards)
            sizes = np.diff(shard_starts, append=len(shards))
            columns = {
                "block": pa.repeat(block["block"][0], len(sizes)),
                "order": np.full(len(sizes), order, np.int32),
                "shard": shards[shard_starts],
                "size": sizes,
                "keys": varints.pack_deltas(unique_keys, sizes),
                "counts": varints.pack(counts, sizes),
            }
            messages.append(pa.table(columns))
        return pa.concat_tables(messages)

    def score(self, block: pa.Table, global_counts: pa.Table) -> pa.Table:
        """Build a block's backoff automaton from the global n-gram counts and score its texts."""
        stream = _TokenStream(block)
        tokens, ngrams = self._numbered(stream, global_counts.sort_by("shard"))
        log_probs = BackoffAutomaton(
            ngrams, self.train_tokens, self.smoothing
        ).traverse(tokens)
        unigram_counts = ngrams[0].counts[tokens]
        columns = {
            "doc_id": block["doc_id"],
            "trains": block["trains"],
            "n_tokens": stream.lengths,
            "n_known": stream.sums(np.sign(unigram_counts)),
            "score": stream.sums(log_probs),
            "log_counts": stream.sums(np.log10(unigram_counts + 1)),
            "vocabulary_share": stream.sums(
                stream.trains / np.maximum(unigram_counts, 1)
            ),
        }
        return pa.table(columns)

    def _numbered(
        self, stream: _TokenStream, global_counts: pa.Table
    ) -> tuple[np.ndarray, list[NGrams]]:
        """Assign ids to each order's n-grams by sorted key, matching the sequence sent by `ask`."""
        tokens = lower_ids = np.zeros(len(stream.hashes), np.int32)
        ngrams = []
        for order, (ends, keys) in enumerate(
            stream.n_grams(self.order, self.divisor), 1
        ):
            packed_counts = global_counts.filter(pc.field("order") == order)[
                "counts"
            ].combine_chunks()
            counts = varints.unpack(packed_counts).view(np.int64)
            ngram_ids = np.zeros_like(lower_ids)
            end_by_id = np.empty(len(counts), np.int64)
            ngram_ids[ends] = key_indices = np.unique(keys, return_inverse=True)[1]
            end_by_id[key_indices] = ends
            tokens = ngram_ids if order == 1 else tokens
            ngrams.append(
                NGrams(
                    lower_ids[end_by_id - 1],
                    lower_ids[end_by_id],
                    tokens[end_by_id],
                    counts,
                )
            )
            lower_ids = ngram_ids
        return tokens, ngrams


def _aggregate_shard_counts(questions: pa.Table) -> pa.Table:
    """Replace each local count in a shard's messages with the total across all blocks."""
    sizes = questions["size"].to_numpy()
    keys = varints.unpack_deltas(questions["keys"].combine_chunks(), sizes)
    key_indices = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(
        key_indices, varints.unpack(questions["counts"].combine_chunks())
    )
    packed_counts = varints.pack(totals.astype(np.int64)[key_indices], sizes)
    return questions.select(["block", "order", "shard"]).append_column(
        "counts", packed_counts
    )
