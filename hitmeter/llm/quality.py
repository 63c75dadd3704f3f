"""A byte-level CNN quality classifier that is tokenizer-free and language-agnostic.

Each text is split into overlapping chunks. Each chunk goes through a convolution, max pooling
and one hidden layer. The hidden activations are then mean- and max-pooled across chunks, so the
predicted probability reflects both the overall quality of a text and its worst section.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from hitmeter.llm.arrays import (
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    release_memory,
)
from hitmeter.llm.texts import flatten_bytes, map_texts
from hitmeter.llm.training import Adam, LabelledSample, sigmoid

CHUNK_BYTES = 96
CHUNK_OVERLAP = 16
# Must be even, because filters are applied to two bytes at a time.
FILTER_WIDTH = 4
CHUNKS_PER_BATCH = 2_048
# Standard deviation of the initial filter weights, and the typical max activation it produces.
FILTER_INIT_SCALE = 0.5
TYPICAL_MAX_ACTIVATION = 2.2


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. The sample is capped at `max_rows` whole texts and `max_bytes` in total."""

    max_rows: int = 6_000
    max_bytes: int = 24 << 20
    filters: int = 32
    hidden: int = 16
    steps: int = 400
    batch_size: int = 16
    rate: float = 0.02
    seed: int = 0


class Chunks(NamedTuple):
    """Chunked texts: `data` has one row per chunk, and `counts` the number of chunks per text."""

    data: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Chunks:
        """Split each text into overlapping chunks, aligning the last with the end of the text.

        Texts shorter than one chunk are zero-padded.
        """
        sizes, flat_bytes = flatten_bytes(texts)
        stride = CHUNK_BYTES - CHUNK_OVERLAP
        last_starts = np.maximum(sizes - CHUNK_BYTES, 0)
        counts = 1 + -(-last_starts // stride)
        text_ids = sizes_to_group_ids(counts)
        starts = sizes_to_offsets(sizes)[text_ids] + np.minimum(
            stride * concat_ranges(0, counts), last_starts[text_ids]
        )
        padded = np.pad(flat_bytes, (0, CHUNK_BYTES))
        data = np.lib.stride_tricks.sliding_window_view(padded, CHUNK_BYTES)[starts]
        short_idx = np.flatnonzero(sizes[text_ids] < CHUNK_BYTES)
        data[short_idx] *= np.arange(CHUNK_BYTES) < sizes[text_ids[short_idx], None]
        return cls(data, counts)


class ByteConvNet(NamedTuple):
    """The network's weights. `filters` is indexed by kernel offset, byte value and filter."""

    filters: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> ByteConvNet:
        """Train on `documents` (`doc_id`, `text`) and `labels` (`doc_id`, `label`, 1 if good).

        See `LabelledSample.draw` for null and duplicate handling. Unless both classes are
        present, the model predicts a constant score: low if all labels are bad, otherwise high.
        """
        sample = LabelledSample.draw(
            documents, labels, config.max_rows, config.max_bytes
        )
        model = cls.from_sample(sample, config)
        del sample
        release_memory()
        return model

    @classmethod
    def from_sample(
        cls, sample: LabelledSample, config: TrainingConfig = TrainingConfig()
    ) -> ByteConvNet:
        """Minimise log loss on class-balanced batches, reweighted to the sample's class ratio."""
        rng = np.random.default_rng(config.seed)
        model = cls._untrained(config, rng)
        positives = np.flatnonzero(sample.labels >= 0.5)
        negatives = np.flatnonzero(sample.labels < 0.5)
        model.output_bias[:] = np.log((len(positives) + 0.2) / (len(negatives) + 0.1))
        if not len(positives) or not len(negatives):
            model.output_weights[:] = 0
            return model

        optimiser = Adam(model)
        half_batch = config.batch_size // 2
        sample_weights = np.repeat([len(positives), len(negatives)], half_batch) / (
            half_batch * len(sample.labels)
        )
        for step in range(config.steps):
            batch = np.concatenate(
                [rng.choice(positives, half_batch), rng.choice(negatives, half_batch)]
            )
            chunks = Chunks.of(sample.texts.take(batch))
            gradients = model.gradients(chunks, sample.labels[batch], sample_weights)
            optimiser.step(gradients, config.rate * (1 - step / config.steps))
        return model

    @classmethod
    def _untrained(
        cls, config: TrainingConfig, rng: np.random.Generator
    ) -> ByteConvNet:
        def init_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        hidden_weights = init_normal(
            0.3 * config.filters**-0.5, config.filters, config.hidden
        )
        return cls(
            init_normal(FILTER_INIT_SCALE, FILTER_WIDTH, 256, config.filters),
            # Zero-centre the weights, because the max activations are positively correlated.
            hidden_weights - hidden_weights.mean(axis=0),
            init_normal(0, config.hidden),
            init_normal(config.hidden**-0.5, 2 * config.hidden),
            init_normal(0, 1),
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good. Null is treated as empty."""
        return map_texts(
            lambda texts: pa.array(self.probabilities(texts)), "DOUBLE", text
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Compute the same probabilities as `score` for an in-memory Arrow array."""
        chunks = Chunks.of(texts)
        batches = np.split(
            chunks.data, range(CHUNKS_PER_BATCH, len(chunks.data), CHUNKS_PER_BATCH)
        )
        maxima = np.vstack(
            [_Convolution(self.filters, batch).maxima() for batch in batches]
        )
        return self._head(maxima, chunks.counts)[-1]

    def gradients(
        self, chunks: Chunks, labels: np.ndarray, sample_weights: np.ndarray
    ) -> ByteConvNet:
        """Backpropagate the weighted log loss and return the gradients as a `ByteConvNet`."""
        maxima, max_positions = _Convolution(
            self.filters, chunks.data
        ).maxima_with_places()
        hidden, pooled, probabilities = self._head(maxima, chunks.counts)
        text_ids = sizes_to_group_ids(chunks.counts)
        hidden_size = hidden.shape[1]

        grad_logits = sample_weights * (probabilities - labels)
        grad_pooled = np.outer(grad_logits, self.output_weights)[text_ids]
        is_max = hidden == pooled[text_ids, hidden_size:]
        tie_counts = np.add.reduceat(is_max, sizes_to_offsets(chunks.counts)[:-1])[
            text_ids
        ]
        grad_from_mean = grad_pooled[:, :hidden_size] / chunks.counts[text_ids, None]
        grad_hidden = (1 - hidden**2) * (
            grad_from_mean + grad_pooled[:, hidden_size:] * is_max / tie_counts
        )
        # Max pooling routes each filter's gradient only to the bytes in its argmax window.
        grad_maxima = (grad_hidden @ self.hidden_weights.T).ravel()
        grad_filters = np.empty_like(self.filters)
        filter_count = maxima.shape[1]
        for offset in range(FILTER_WIDTH):
            input_bytes = np.take_along_axis(
                chunks.data, max_positions + offset, axis=1
            ).astype(np.int64)
            flat_idx = (input_bytes * filter_count + np.arange(filter_count)).ravel()
            grad_filters[offset] = np.bincount(
                flat_idx, grad_maxima, 256 * filter_count
            ).reshape(256, -1)
        return ByteConvNet(
            grad_filters,
            maxima.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            pooled.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        )

    def _head(
        self, maxima: np.ndarray, chunk_counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return per-chunk hidden activations, and per-text pooled features and probabilities."""
        hidden = np.tanh(
            maxima.astype(np.float64) @ self.hidden_weights + self.hidden_bias
        )
        text_starts = sizes_to_offsets(chunk_counts)[:-1]
        means = np.add.reduceat(hidden, text_starts) / chunk_counts[:, None]
        pooled = np.hstack([means, np.maximum.reduceat(hidden, text_starts)])
        return hidden, pooled, sigmoid(pooled @ self.output_weights + self.output_bias)


class _Convolution:
    """A 1D convolution, vectorised across chunks and evaluated one position at a time.

    On one-hot bytes, convolution reduces to a sum of table lookups. Tables are precomputed for
    the byte pairs present in the input, which halves the lookups and keeps them in CPU cache.
    """

    PLACES = range(CHUNK_BYTES - FILTER_WIDTH + 1)

    def __init__(self, filters: np.ndarray, chunks: np.ndarray) -> None:
        bytes_by_position = chunks.T.astype(np.intp, order="C")
        pairs = bytes_by_position[:-1] << 8 | bytes_by_position[1:]
        pair_ids = np.zeros(1 << 16, np.intp)
        pair_ids[pairs] = 1
        unique_pairs = np.flatnonzero(pair_ids)
        pair_ids[unique_pairs] = np.arange(len(unique_pairs))
        self._pairs = pair_ids.take(pairs)
        self._tables = {
            offset: filters[offset][unique_pairs >> 8]
            + filters[offset + 1][unique_pairs & 255]
            for offset in range(0, FILTER_WIDTH, 2)
        }

    def maxima(self) -> np.ndarray:
        """Return each filter's max activation per chunk, minus `TYPICAL_MAX_ACTIVATION`."""
        running_max = self._responses(0)
        for position in self.PLACES[1:]:
            np.maximum(running_max, self._responses(position), out=running_max)
        return running_max - TYPICAL_MAX_ACTIVATION

    def maxima_with_places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the `maxima` and the position where each first occurs."""
        running_max = self._responses(0)
        max_positions = np.zeros(running_max.shape, np.uint8)
        for position in self.PLACES[1:]:
            activations = self._responses(position)
            np.maximum(
                max_positions,
                (activations > running_max) * np.uint8(position),
                out=max_positions,
            )
            np.maximum(running_max, activations, out=running_max)
        return running_max - TYPICAL_MAX_ACTIVATION, max_positions

    def _responses(self, position: int) -> np.ndarray:
        total, *partial_sums = (
            table.take(self._pairs[position + offset], axis=0)
            for offset, table in self._tables.items()
        )
        for partial_sum in partial_sums:
            total += partial_sum
        return total
