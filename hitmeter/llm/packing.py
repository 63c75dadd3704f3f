"""Pack examples into training sequences under three capacity constraints.

Each sequence has limits on tokens, segments and loss tokens. Sequences are filled using the
dot-product heuristic for vector bin packing: among the pieces that fit, choose the one whose
demand has the largest dot product with the remaining capacity, both normalized by the limits
(Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).

Each task packs its own partition using a bounded pool of pending pieces, so token IDs are never
shuffled and key skew cannot overload a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hitmeter.llm.arrays import sizes_to_offsets, release_memory, slice_by_weight
from hitmeter.llm.texts import SLICE_BYTES, flatten_bytes, text_or_empty
from hitmeter.llm.tokenizing import Encoder, encoder_for, read_tokenizer
from hitmeter.shipping import ship_package

PIECES_PER_BATCH = 512
SEQUENCE_BITS = 32

PACKED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "loss_tokens": pa.int64(),
        "ids": pa.binary(),
        "loss_mask": pa.binary(),
    }
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for one packed sequence."""

    tokens: int = 2_048
    segments: int = 64
    loss_tokens: int = 2_048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


class Piece(NamedTuple):
    """A contiguous span of an example's token IDs, with its loss mask."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray
    bears_loss: np.ndarray

    def demand(self) -> tuple[int, int, int]:
        """Return the token, segment and loss token counts, in `SequenceLimits` order."""
        return len(self.ids), 1, np.count_nonzero(self.bears_loss)


def build_document_examples(documents: DataFrame) -> DataFrame:
    """Build one example per row of `doc_id` and `text`, with all tokens included in the loss."""
    part = F.struct(F.col("text").alias("text"), F.lit(True).alias("bears_loss"))
    return documents.select("doc_id", F.array(part).alias("parts"))


def build_conversation_examples(
    turns: DataFrame, trained_role: str = "assistant", turns_per_example: int = 1_024
) -> DataFrame:
    """Build one example per `conv_id`, ordered by `turn`, with loss only on `trained_role`.

    Long conversations start a new example at every multiple of `turns_per_example`. Duplicate
    rows are removed, and rows with a null `conv_id` are dropped.
    """
    turn = F.struct(
        "turn", "text", F.col("role").eqNullSafe(trained_role).alias("bears_loss")
    )
    return (
        turns.where(F.col("conv_id").isNotNull())
        .groupBy(
            F.col("conv_id").alias("doc_id"), F.floor(F.col("turn") / turns_per_example)
        )
        .agg(F.array_sort(F.collect_set(turn)).alias("parts"))
        .select("doc_id", "parts")
    )


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    end_id: int = 1,
    tokenizer_path: str | None = None,
    pool_size: int = 2_048,
) -> DataFrame:
    """Tokenize examples and pack them into sequences, returning one `PACKED_SCHEMA` row per piece.

    An example has a `doc_id` and `parts`, each with `text` and `bears_loss`. The parts' token IDs
    are concatenated and followed by the EOS token `end_id`, which is included in the loss. An
    example is split only if it exceeds a limit on its own. `start` is the piece's token offset in
    the example, and `offset` is its token offset in the sequence. `ids` holds little-endian 32-bit
    integers, and `loss_mask` has one bit per token, least significant bit first.

    Null texts and lists are treated as empty, so every row produces at least the EOS token. A null
    `bears_loss` is treated as false. Duplicate rows and null IDs are preserved, and other columns
    are ignored. Packing depends on row order within each partition, so materialize the result
    before shuffling it.
    """
    spark = examples.sparkSession
    ship_package(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            piece
            for batch in batches
            for example in _encode_examples(
                batch, encoder_for(tokenizer_broadcast.value), end_id
            )
            for piece in split_example(example, limits)
        )
        first_id = TaskContext.get().partitionId() << SEQUENCE_BITS
        return _to_record_batches(
            enumerate(fill_sequences(pieces, limits, pool_size), first_id)
        )

    parts = F.coalesce("parts", F.array())
    return examples.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.transform(parts, lambda part: text_or_empty(part.text)).alias("texts"),
        F.transform(parts, lambda part: part.bears_loss.eqNullSafe(True)).alias(
            "bears_loss"
        ),
    ).mapInArrow(pack_partition, from_arrow_schema(PACKED_SCHEMA))


def split_example(example: Piece, limits: SequenceLimits) -> Iterator[Piece]:
    """Split a complete example into the fewest pieces that each fit an empty sequence."""
    doc_id, start, doc_tokens, token_ids, loss_mask = example
    while start < doc_tokens:
        stop = start + limits.tokens
        if np.count_nonzero(loss_mask[start:stop]) > limits.loss_tokens:
            stop = start + int(
                np.flatnonzero(loss_mask[start:stop])[limits.loss_tokens]
            )
        # Copy the slices so a long-lived piece does not keep its whole batch in memory.
        arrays = token_ids[start:stop].copy(), loss_mask[start:stop].copy()
        yield Piece(doc_id, start, doc_tokens, *arrays)
        start = stop


def fill_sequences(
    pieces: Iterable[Piece], limits: SequenceLimits, pool_size: int
) -> Iterator[list[Piece]]:
    """Greedily fill sequences from a pool of pieces, refilling the pool before each sequence."""
    capacity = np.array(astuple(limits), np.float64)
    pieces = iter(pieces)
    pool: list[Piece] = []
    demands = np.empty((len(capacity), pool_size))
    while True:
        for piece in islice(pieces, pool_size - len(pool)):
            demands[:, len(pool)] = piece.demand()
            pool.append(piece)
        if not pool:
            return
        remaining, sequence = capacity.copy(), []
        while pool and remaining[0]:
            pending = demands[:, : len(pool)]
            scores = (
                (remaining / capacity**2)
                @ pending
                * (pending <= remaining[:, None]).all(axis=0)
            )
            best = scores.argmax()
            if not scores[best]:
                break
            remaining -= pending[:, best]
            sequence.append(pool[best])
            pool[best], pending[:, best] = pool[-1], pending[:, -1]
            pool.pop()
        yield sequence


def _encode_examples(
    batch: pa.RecordBatch, encoder: Encoder, end_id: int
) -> Iterator[Piece]:
    """Tokenize a batch and yield each example as a single unsplit piece."""
    doc_ids = batch["doc_id"].to_pylist()
    texts = batch["texts"].flatten()
    loss_flags = batch["bears_loss"].flatten().to_numpy(zero_copy_only=False)
    part_offsets = sizes_to_offsets(batch["texts"].value_lengths().to_numpy())
    example_bytes = np.diff(sizes_to_offsets(flatten_bytes(texts)[0])[part_offsets])
    for row_slice in slice_by_weight(example_bytes, SLICE_BYTES):
        part_bounds = part_offsets[row_slice.start : row_slice.stop + 1]
        part_slice = slice(part_bounds[0], part_bounds[-1])
        counts, token_ids = encoder.encode(texts[part_slice])
        ends = sizes_to_offsets(counts)[part_bounds[1:] - part_slice.start]
        token_ids = np.insert(token_ids, ends, end_id)
        loss_mask = np.insert(np.repeat(loss_flags[part_slice], counts), ends, True)
        stops = (ends + np.arange(1, len(ends) + 1)).tolist()
        for doc_id, start, stop in zip(doc_ids[row_slice], [0, *stops], stops):
            yield Piece(
                doc_id, 0, stop - start, token_ids[start:stop], loss_mask[start:stop]
            )
    release_memory()


def _to_record_batches(
    sequences: Iterable[tuple[int, list[Piece]]],
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for sequence_id, pieces in sequences:
            offset = 0
            for piece in pieces:
                length, _, loss_tokens = piece.demand()
                loss_mask = np.packbits(piece.bears_loss, bitorder="little").tobytes()
                token_ids = piece.ids.astype("<u4").tobytes()
                doc_fields = piece.doc_id, piece.start, length, piece.doc_tokens
                yield *doc_fields, sequence_id, offset, loss_tokens, token_ids, loss_mask
                offset += length

    rows = iter_rows()
    while chunk := list(islice(rows, PIECES_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=PACKED_SCHEMA)
