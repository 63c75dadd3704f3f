"""Batch encoding of text columns into token ids, using a public tokenizer's JSON file."""

from __future__ import annotations

import os
import string
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from hitmeter.llm.arrays import sizes_to_offsets, concat_ranges
from hitmeter.llm.texts import Words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
SLOT_BITS = 22
REMEMBERED_IDS = 1 << 23
WORDS_PER_CALL = 256

# Latin-1 letters, and the punctuation that ends a word when it follows an ASCII letter.
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PUNCTUATION = '.,;:!?#$%&*@)"'

# Run through both encoders to check that a tokenizer encodes each word independently.
PROBE_TEXT = "".join(f" It's{mark}a{mark}{mark}1" for mark in PUNCTUATION)
PROBE_TEXT += f" {LETTERS} \t\n\n\r\x0b\x0c é \u0301x "


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer definition from a local file, by default a word BPE in `$TOKENIZER_DIR`."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the per-process encoder, so that successive tasks share its word cache."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    text_encoder = Encoder(tokenizer)
    if not getattr(tokenizer.model, "end_of_word_suffix", None):
        return text_encoder
    word_encoder = WordEncoder(tokenizer)
    probe = pa.array([PROBE_TEXT])
    ids_match = np.array_equal(
        word_encoder.encode(probe)[1], text_encoder.encode(probe)[1]
    )
    return word_encoder if ids_match else text_encoder


class Encoder:
    """A batch encoder that matches `Tokenizer.encode(text, add_special_tokens=False)`."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count per text and the concatenated token ids."""
        return _encode_batch(self._tokenizer, texts.to_pylist())


class WordEncoder(Encoder):
    """A much faster equivalent of `Encoder` for a BPE that drops whitespace and marks word ends.

    Token ids are cached in a fixed-size table keyed by each word's 64-bit hash. Uncached words
    with only letters go straight to the BPE, without repeating normalisation or pre-tokenization.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        self._bare = Tokenizer(tokenizer.model)
        self._bare.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        self._spellings = {
            ord(letter): _preprocess_text(tokenizer, letter) for letter in LETTERS
        }
        suffix = tokenizer.model.end_of_word_suffix
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True

        self._hashes = np.zeros(1 << SLOT_BITS, np.uint64)
        self._spans = np.zeros((1 << SLOT_BITS, 2), np.int32)
        self._ids = np.empty(REMEMBERED_IDS, np.int32)
        self._used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count per text and the concatenated token ids."""
        if self._used > REMEMBERED_IDS:
            self._hashes[:], self._used = 0, 0
        words = Words.of(texts).cut_between(
            string.ascii_letters.encode(), PUNCTUATION.encode()
        )
        hashes = words.hashes()
        slots = (hashes >> 64 - SLOT_BITS).view(np.int64)
        spans = self._spans.take(slots, axis=0)

        cache_misses = np.flatnonzero(self._hashes.take(slots) != hashes)
        _, first_idx, inverse_idx = np.unique(
            hashes[cache_misses], return_index=True, return_inverse=True
        )
        new_idx = cache_misses[first_idx]
        spans[cache_misses] = self._learn(words.spelled(new_idx))[inverse_idx]
        self._hashes[slots[new_idx]], self._spans[slots[new_idx]] = (
            hashes[new_idx],
            spans[new_idx],
        )

        starts, sizes = spans.T
        token_counts = np.diff(sizes_to_offsets(sizes)[sizes_to_offsets(words.counts)])
        return token_counts, self._ids.take(concat_ranges(starts, sizes))

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode `words`, cache their token ids and return each word's (start, size) span."""
        is_alpha = pc.match_substring_regex(words, f"^[{LETTERS}]+$").to_numpy(
            zero_copy_only=False
        )
        spans = np.empty((len(words), 2), np.int32)
        for mask, encode in (
            (is_alpha, self._encode_letters),
            (~is_alpha, super().encode),
        ):
            sizes, ids = encode(words.filter(mask))
            spans[mask] = np.column_stack(
                [self._used + sizes_to_offsets(sizes)[:-1], sizes]
            )
            self._used += len(ids)
            if self._used > len(self._ids):
                self._ids = np.pad(self._ids, (0, self._used - len(self._ids)))
            self._ids[self._used - len(ids) : self._used] = ids
        return spans

    def _encode_letters(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        lines = [
            " ".join(word_list[start : start + WORDS_PER_CALL]).translate(
                self._spellings
            )
            for start in range(0, len(word_list), WORDS_PER_CALL)
        ]
        _, ids = _encode_batch(self._bare, lines)
        sizes = np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
        # Fall back if an out-of-vocabulary letter left a word without an end-of-word token.
        return (sizes, ids) if len(sizes) == len(words) else super().encode(words)


def _encode_batch(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ids = chain.from_iterable(encoding.ids for encoding in encodings)
    return np.fromiter(map(len, encodings), np.int64), np.fromiter(ids, np.int32)


def _preprocess_text(tokenizer: Tokenizer, text: str) -> str:
    if tokenizer.normalizer:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer:
        text = "".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )
    return text
