"""Training utilities for both classifiers: bounded sampling of labelled texts and an optimiser."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmeter.llm.arrays import release_memory
from hitmeter.llm.texts import text_or_empty

# Texts larger than this fraction of the sample's byte limit are excluded.
MAX_TEXT_SHARE = 1 / 16


@dataclass(frozen=True)
class LabelledSample:
    """Deduplicated, untruncated texts with labels in [0, 1], ordered by a hash of their ids."""

    texts: pa.Array
    labels: np.ndarray

    @classmethod
    def draw(
        cls, documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
    ) -> LabelledSample:
        """Sample uniformly from the documents (`doc_id`, `text`) that have a `label`.

        At most `max_rows` texts and `max_bytes` are collected to the driver. Null ids and labels
        are ignored. If an id has several texts, the lexicographically greatest is kept. Duplicate
        texts are merged into a single example with their labels averaged.
        """
        sort_keys = [F.xxhash64("doc_id"), F.col("doc_id")]
        sampled_labels = (
            labels.filter(F.col("label").isNotNull())
            .groupBy("doc_id")
            .agg(F.avg(F.col("label").cast("double")).alias("label"))
            .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
            .orderBy(sort_keys)
            .limit(max_rows)
        )
        byte_length = F.octet_length("text")
        table = (
            documents.select("doc_id", text_or_empty("text").alias("text"))
            .join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.max("text").alias("text"))
            .filter(byte_length <= MAX_TEXT_SHARE * max_bytes)
            .groupBy("text")
            .agg(F.min("doc_id").alias("doc_id"), F.avg("label").alias("label"))
            .withColumn(
                "bytes_so_far", F.sum(byte_length + 1).over(Window.orderBy(sort_keys))
            )
            .filter(F.col("bytes_so_far") <= max_bytes)
            .orderBy(sort_keys)
            .toArrow()
        )
        # Arrow's default memory pool would retain this memory until the application exits.
        texts = table["text"].combine_chunks(pa.system_memory_pool())
        sample = cls(texts, table["label"].to_numpy().copy())
        del table
        release_memory()
        return sample


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates `parameters` in place."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self._parameters = parameters
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one optimisation step to every parameter."""
        self._steps += 1
        bias_corrected_rate = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            self._parameters, gradients, self._moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (np.square(gradient) - second_moment)
            param -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities with a numerically stable sigmoid."""
    return np.exp(-np.logaddexp(0, -logits))
