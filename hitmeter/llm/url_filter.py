"""URL filtering with allow and block glob rules, all matched in a single pass.

Each symbol of each rule is one bit in a state vector that spans as many 64-bit words as needed.
Each input byte costs one shift and two masks (Shift-And; see Navarro and Raffinot, "Flexible
Pattern Matching in Strings", 2002), so no rule can cause backtracking.

A rule must match a URL's entire canonical form: a leading dot, the host and the path.
In a glob, `?` matches any character except a slash, `*` matches zero or more such characters,
`**` matches any sequence including slashes, and a backslash escapes the next character.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hitmeter.llm.arrays import sizes_to_offsets
from hitmeter.llm.texts import flatten_bytes, map_texts

Verdict = Literal["allow", "block"]

# The automaton is sent to every executor and uses 64 bytes per symbol.
MAX_SYMBOLS = 1 << 20
STATE_WORDS_AT_ONCE = 1 << 18

ANY_BYTE = bytes(range(256))
NON_SLASH_BYTES = ANY_BYTE.replace(b"/", b"")
UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
NON_SLASH_START_BYTES = NON_SLASH_BYTES.translate(None, UTF8_CONTINUATION_BYTES)


@dataclass(frozen=True)
class Rule:
    """A verdict for URLs whose canonical form matches `glob`, reported under `name`."""

    verdict: Verdict
    glob: str
    name: str

    @classmethod
    def site(cls, verdict: Verdict, prefix: str) -> Rule:
        """A rule like `example.org/es/`: a host and its subdomains, and the start of the path."""
        host, slash, path = prefix.partition("/")
        if not slash:
            raise ValueError(f"a site rule needs a path, if only a slash: {prefix}")
        escaped = re.sub(r"[*?\\]", r"\\\g<0>", f"{host.lower()}/{path}")
        return cls(verdict, f"*.{escaped}**", prefix)

    @classmethod
    def wildcard(cls, verdict: Verdict, glob: str) -> Rule:
        """Create a rule that uses its glob as its name."""
        return cls(verdict, glob, glob)


def sort_longest_first(rules: Sequence[Rule]) -> list[Rule]:
    """Sort rules by descending name length, with block rules first on ties."""
    return sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first `://` up to a `/`, `?` or `#`, lowercasing ASCII only."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def evaluate_url_rules(
    url: Column | str, rules: Sequence[Rule], default: Verdict = "allow"
) -> Column:
    """Return a struct of the first matching `rule` and its `verdict`, or else null and `default`.

    A null URL, or one without `://`, has an empty host and path. URLs are never truncated, and
    each row is evaluated independently.
    """
    automaton = GlobAutomaton([rule.glob for rule in rules])
    outcomes = pa.array(
        [*((rule.name, rule.verdict) for rule in rules), (None, default)],
        pa.struct({"rule": pa.string(), "verdict": pa.string()}),
    )
    return map_texts(
        lambda canonical_urls: outcomes.take(automaton.first_match(canonical_urls)),
        "rule STRING, verdict STRING",
        F.concat(F.lit("."), url_host(url), url_path(url)),
    )


class GlobAutomaton:
    """A Shift-And automaton for multiple globs, packed consecutively from the lowest bit."""

    def __init__(self, globs: Sequence[str]) -> None:
        states_by_glob = [list(_iter_glob_states(glob)) for glob in globs]
        self._bounds = sizes_to_offsets(
            np.array([len(states) for states in states_by_glob], np.int64)
        )
        if self._bounds[-1] > MAX_SYMBOLS:
            raise ValueError(f"the rules have more than {MAX_SYMBOLS} symbols")
        self._words = self._bounds[-1] // 64 + 1
        self._enters, self._stays = np.zeros((2, 256, self._words), np.uint64)
        for bit, transitions in enumerate(
            state for states in states_by_glob for state in states
        ):
            for masks, accepted_bytes in zip((self._enters, self._stays), transitions):
                masks[list(accepted_bytes), bit // 64] |= np.uint64(1 << bit % 64)
        self._initial, self._final = self._mask(self._bounds[:-1]), self._mask(
            self._bounds[1:] - 1
        )

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of each text's first matching glob, or the number of globs if none."""
        batch_size = max(1, STATE_WORDS_AT_ONCE // self._words)
        match_idx = np.empty(len(texts), np.int64)
        for start in range(0, len(texts), batch_size):
            # A sentinel bit above all globs represents no match.
            accepted = self._run(texts.slice(start, batch_size)) & self._final
            accepted |= self._mask(self._bounds[-1:])
            word_idx = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(accepted)), word_idx]
            lowest_set_bit = 64 * word_idx + np.bitwise_count(~bits & (bits - 1))
            match_idx[start : start + batch_size] = (
                np.searchsorted(self._bounds, lowest_set_bit, "right") - 1
            )
        return match_idx

    def _run(self, texts: pa.Array) -> np.ndarray:
        """Return each text's final state. Processing longest first keeps active rows contiguous."""
        sizes, data = flatten_bytes(texts)
        order = np.argsort(-sizes)
        starts = sizes_to_offsets(sizes)[order]
        states = np.tile(self._initial, (len(sizes), 1))
        active_counts = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
        for position, count in enumerate(active_counts.tolist()):
            state = states[:count]
            byte = data[starts[:count] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state &= self._stays[byte]
            state |= shifted & self._enters[byte]
        return states[np.argsort(order)]

    def _mask(self, bit_positions: np.ndarray) -> np.ndarray:
        flags = np.zeros(64 * self._words, bool)
        flags[bit_positions] = True
        return np.packbits(flags, bitorder="little").view("<u8")


def _iter_glob_states(glob: str) -> Iterator[tuple[bytes, bytes]]:
    """Yield each NFA state of a glob as (entry transition bytes, self-loop bytes).

    The initial state has no entry transition, so bits never carry from one glob into the next.
    """
    entry_bytes, loop_bytes = b"", b""
    for symbol in re.findall(r"\*+|\\?.", glob, re.DOTALL):
        if symbol.startswith("*"):
            loop_bytes = NON_SLASH_BYTES if symbol == "*" else ANY_BYTE
        elif symbol == "?":
            yield entry_bytes, loop_bytes
            entry_bytes = NON_SLASH_START_BYTES
            loop_bytes = UTF8_CONTINUATION_BYTES
        else:
            for byte in symbol[-1].encode():
                yield entry_bytes, loop_bytes
                entry_bytes, loop_bytes = bytes([byte]), b""
    yield entry_bytes, loop_bytes
