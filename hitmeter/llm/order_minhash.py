"""Order MinHash: locality-sensitive hashing that accounts for shingle overlap and order.

Each shingle is labeled with its number of prior occurrences in the text. A sketch selects the few
labeled shingles with the smallest hashes and lists them in text order (Marçais et al.,
"Locality-Sensitive Hashing for the Edit Distance", 2019).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hitmeter.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    extend_hash,
    flatten_lists,
    to_list_array,
    sizes_to_group_ids,
    positions_in_runs,
    concat_ranges,
    mix64,
)
from hitmeter.llm.texts import Words

# Expected number of shingles below a text's initial hash cutoff, as a multiple of the sample size.
SHORTLIST_FACTOR = 4


def hashed_words(texts: pa.Array) -> pa.ListArray:
    """Lowercase each text, split it on whitespace and return a 32-bit hash per word."""
    words = Words.of(pc.utf8_lower(texts))
    return to_list_array(words.counts, words.hashes().astype(np.int32))


@dataclass(frozen=True)
class OrderMinHash:
    """Computes `sketches` sketches per text, each of `sampled` shingles of `shingle_words` words.

    For two long texts with edit similarity s, each sketch matches with probability at least
    (s / (2 - s)) ** sampled. With the defaults, the false negative rate is 1 in 18,000 at
    similarity 0.8 and 1 in four billion at 0.9.
    """

    shingle_words: int = 5
    sampled: int = 3
    sketches: int = 28
    seed: int = 0

    def shingles(self, words: pa.Array) -> pa.ListArray:
        """Convert `hashed_words` to ordered 64-bit shingles. Short or empty texts produce one."""
        counts, hashes = flatten_lists(words)
        padded_counts = np.maximum(counts, self.shingle_words)
        offsets = sizes_to_offsets(padded_counts)
        padded = np.zeros(offsets[-1] + self.shingle_words, np.uint64)
        padded[concat_ranges(offsets[:-1], counts)] = mix64(hashes)
        rolling_hash = np.zeros(offsets[-1], np.uint64)
        for shift in range(self.shingle_words):
            rolling_hash *= GOLDEN_RATIO_64
            rolling_hash += padded[shift : shift + offsets[-1]]
        sizes = padded_counts - self.shingle_words + 1
        return to_list_array(
            sizes, rolling_hash[concat_ranges(offsets[:-1], sizes)].view(np.int64)
        )

    def buckets(self, texts: pa.Array) -> pa.ListArray:
        """Return one 64-bit LSH bucket key per sketch for each text."""
        sizes, shingles = flatten_lists(self.shingles(hashed_words(texts)))
        shingles = mix64(shingles)
        text_ids = sizes_to_group_ids(sizes)
        labeled = extend_hash(
            shingles, _count_prior_occurrences(shingles, text_ids)
        ).astype(np.uint32)
        sample_sizes = np.minimum(sizes, self.sampled)
        shortlist_fraction = np.minimum(1, SHORTLIST_FACTOR * self.sampled / sizes)
        cutoffs = np.repeat((shortlist_fraction * (2**32 - 1)).astype(np.uint32), sizes)

        keys = []
        for salt in mix64(np.arange(1, self.sketches + 1) + self.seed * self.sketches):
            ranks = labeled * np.uint32(salt >> 32 | 1)
            shortlist = np.flatnonzero(ranks <= cutoffs)
            is_undersampled = (
                np.bincount(text_ids[shortlist], minlength=len(sizes)) < sample_sizes
            )
            if is_undersampled.any():
                shortlist = np.flatnonzero(
                    (ranks <= cutoffs) | np.repeat(is_undersampled, sizes)
                )
            shortlist = shortlist[
                np.argsort(text_ids[shortlist] << 32 | ranks[shortlist])
            ]
            bottom_k = np.sort(
                shortlist[positions_in_runs(text_ids[shortlist]) < self.sampled]
            )
            ordered_hashes = extend_hash(
                shingles[bottom_k] ^ salt, concat_ranges(0, sample_sizes)
            )
            keys.append(
                np.add.reduceat(ordered_hashes, sizes_to_offsets(sample_sizes)[:-1])
            )
        return to_list_array(
            np.full(len(texts), self.sketches), np.ravel(keys, "F").view(np.int64)
        )


def _count_prior_occurrences(shingles: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Count the prior occurrences of each shingle within its text."""
    keys = shingles + text_ids.astype(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(keys)
    is_duplicate = np.diff(keys[order]) == 0
    duplicates = np.sort(
        order[np.append(is_duplicate, False) | np.append(False, is_duplicate)]
    )
    duplicates = duplicates[np.argsort(keys[duplicates], kind="stable")]
    occurrences = np.zeros(len(keys), np.int64)
    occurrences[duplicates] = positions_in_runs(keys[duplicates])
    return occurrences
