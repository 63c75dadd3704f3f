"""Wrapper induction: union-free regular expressions over the tags and text of a site's pages.

A page is itself an expression that matches only that page. Aligning two expressions gives one
that matches all pages of both. Text mismatches become slots, and tag mismatches become repeated
groups where possible, or else optional terms (Crescenzi, Mecca and Merialdo, "RoadRunner: Towards
Automatic Data Extraction from Large Web Sites", 2001). Since any two wrappers can be aligned,
each task can learn from a subset of pages and the partial results can be merged.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from hashlib import blake2b
from typing import NamedTuple
from zlib import crc32

TEXT_LABEL = "#text"
MAX_REPEAT_LENGTH = 4
# Up to this many siblings are distinguished by position, e.g. the columns of a page layout.
SHORT_LIST_THRESHOLD = 16
# The label of an unordered group `(a? b? c?)+`, which has one term per distinct label.
UNORDERED_LABEL = "(*)"
# Text is part of the template if it is identical across this many distinct articles.
MIN_TEMPLATE_ARTICLES = 5


class Slot(NamedTuple):
    """Statistics for one text position: its page, block and character counts.

    `checksum` is the text's checksum, or None if the text has varied. For constant text,
    `articles` holds the checksums of up to `MIN_TEMPLATE_ARTICLES` articles it appeared with.
    `values` holds the indices of the current page's blocks at this position.
    """

    pages: int
    blocks: int
    chars: int
    link_chars: int
    checksum: int | None
    articles: tuple[int, ...] = ()
    values: tuple[int, ...] = ()

    def merged(self, other: Slot, same_pages: bool) -> Slot:
        """Return the combined statistics of two aligned slots."""
        checksum = self.checksum if self.checksum == other.checksum else None
        articles = () if checksum is None else sorted({*self.articles, *other.articles})
        return Slot(
            max(self.pages, other.pages) if same_pages else self.pages + other.pages,
            self.blocks + other.blocks,
            self.chars + other.chars,
            self.link_chars + other.link_chars,
            checksum,
            tuple(articles[:MIN_TEMPLATE_ARTICLES]),
            self.values + other.values,
        )


class Term(NamedTuple):
    """A wrapper node: a text slot, an element with `children`, or a group labelled `(a b)`."""

    label: str
    children: tuple[Term, ...] = ()
    slot: Slot | None = None
    optional: bool = False
    repeated: bool = False


Wrapper = tuple[Term, ...]


def align(left: Wrapper, right: Wrapper, same_pages: bool = False) -> Wrapper:
    """Merge two wrappers into one that matches the pages of both, generalising only mismatches."""
    if _is_unordered_group(left) or _is_unordered_group(right):
        return _make_unordered_group(
            [*_merge_by_label(left), *_merge_by_label(right)], same_pages
        )
    if _labels(left) != _labels(right):
        left, right = _fold_repeats(left), _fold_repeats(right)
        left, right = _match_repeated_groups(left, right), _match_repeated_groups(
            right, left
        )
    left_labels = _labels(left)
    right_labels = _labels(right)
    if left_labels == right_labels:
        return tuple([_unify(a, b, same_pages) for a, b in zip(left, right)])
    terms = []
    for opcode, *bounds in SequenceMatcher(
        None, left_labels, right_labels
    ).get_opcodes():
        left_terms, right_terms = (
            left[bounds[0] : bounds[1]],
            right[bounds[2] : bounds[3]],
        )
        if opcode == "equal":
            terms += [_unify(a, b, same_pages) for a, b in zip(left_terms, right_terms)]
        else:
            terms += [term._replace(optional=True) for term in left_terms + right_terms]
    return tuple(terms)


def fold_long_lists(wrapper: Wrapper) -> Wrapper:
    """Collapse repeats in long sibling lists, such as menus, into repeated groups."""
    terms = tuple(
        [
            t._replace(children=fold_long_lists(t.children)) if t.children else t
            for t in wrapper
        ]
    )
    return _fold_repeats(terms) if len(terms) > SHORT_LIST_THRESHOLD else terms


def relax_list_order(wrapper: Wrapper) -> Wrapper:
    """Convert long sibling lists to unordered groups, so new orderings do not grow the wrapper."""
    if sum(1 for _ in _flatten_groups(wrapper)) > SHORT_LIST_THRESHOLD:
        wrapper = _make_unordered_group(_merge_by_label(wrapper), same_pages=True)
        return (wrapper[0]._replace(children=_relax_children(wrapper[0].children)),)
    return _relax_children(wrapper)


def layout_signature(page: Wrapper) -> str:
    """Return a signature of a page's set of tag paths. Similar sets tend to sort close together."""

    def hash_paths(terms: Wrapper, parent_hash: int) -> Iterator[int]:
        for term in terms:
            if not term.slot:
                yield (path_hash := crc32(f"/{term.label}".encode(), parent_hash))
                yield from hash_paths(term.children, path_hash)

    sorted_hashes = b"".join(
        path_hash.to_bytes(4) for path_hash in sorted(set(hash_paths(page, 0)))
    )
    return sorted_hashes[:16].hex() + blake2b(sorted_hashes, digest_size=8).hexdigest()


def count_terms(wrapper: Wrapper) -> int:
    """Count the terms in a wrapper recursively."""
    return len(wrapper) + sum(
        [count_terms(term.children) for term in wrapper if term.children]
    )


def describe(wrapper: Wrapper) -> str:
    """Format a wrapper as an expression such as `<ul>(<li>#text</li>)+</ul>`."""

    def format_term(term: Term) -> str:
        inner = describe(term.children)
        if term.slot:
            inner = TEXT_LABEL if term.slot.checksum is None else "#fixed"
        elif not term.label.startswith("("):
            inner = f"<{term.label}>{inner}</{term.label.split()[0]}>"
        quantifier = ("", "?", "+", "*")[term.optional + 2 * term.repeated]
        return f"({inner}){quantifier}" if quantifier else inner

    return "".join(map(format_term, wrapper))


def dumps(wrapper: Wrapper) -> str:
    """Serialize a wrapper to JSON."""
    return json.dumps(wrapper, separators=(",", ":"))


def loads(text: str) -> Wrapper:
    """Deserialize a wrapper from the JSON produced by `dumps`."""

    def decode_slot(encoded: list) -> Slot:
        *fields, articles, _ = encoded
        return Slot(*fields, tuple(articles))

    def decode_terms(encoded: list) -> Wrapper:
        return tuple(
            Term(
                label,
                decode_terms(children),
                slot and decode_slot(slot),
                optional,
                repeated,
            )
            for label, children, slot, optional, repeated in encoded
        )

    return decode_terms(json.loads(text))


def _labels(terms: Sequence[Term]) -> list[str]:
    return [term.label for term in terms]


def _unify(first: Term, second: Term, same_pages: bool) -> Term:
    return Term(
        first.label,
        () if first.slot else align(first.children, second.children, same_pages),
        first.slot and first.slot.merged(second.slot, same_pages),
        first.optional or second.optional,
        first.repeated or second.repeated,
    )


def _is_unordered_group(terms: Wrapper) -> bool:
    return len(terms) == 1 and terms[0].label == UNORDERED_LABEL


def _flatten_groups(terms: Wrapper, repeated: bool = False) -> Iterator[Term]:
    for term in terms:
        if term.label.startswith("("):
            is_repeated_group = term.repeated and term.label != UNORDERED_LABEL
            yield from _flatten_groups(term.children, repeated or is_repeated_group)
        else:
            yield term._replace(repeated=True) if repeated else term


def _merge_by_label(terms: Wrapper) -> list[Term]:
    """Merge siblings that share a label into one repeated term, regardless of position."""
    terms_by_label: dict[str, list[Term]] = {}
    for term in _flatten_groups(terms):
        terms_by_label.setdefault(term.label, []).append(term)
    return [
        _unify_copies(copies)._replace(repeated=True) if len(copies) > 1 else copies[0]
        for copies in terms_by_label.values()
    ]


def _make_unordered_group(terms: Sequence[Term], same_pages: bool) -> Wrapper:
    terms_by_label: dict[str, Term] = {}
    for term in terms:
        existing = terms_by_label.get(term.label)
        terms_by_label[term.label] = (
            _unify(existing, term, same_pages) if existing else term
        )
    members = tuple(
        terms_by_label[label]._replace(optional=True)
        for label in sorted(terms_by_label)
    )
    return (Term(UNORDERED_LABEL, members, repeated=True),)


def _relax_children(terms: Wrapper) -> Wrapper:
    return tuple(
        [
            t._replace(children=relax_list_order(t.children)) if t.children else t
            for t in terms
        ]
    )


def _group(terms: Wrapper) -> Term:
    return terms[0] if len(terms) == 1 else Term(f"({' '.join(_labels(terms))})", terms)


def _fold_repeats(terms: Wrapper) -> Wrapper:
    """Collapse consecutive identical tag sequences into repeated groups, shortest first."""
    for width in range(1, MAX_REPEAT_LENGTH + 1):
        labels, folded, start = _labels(terms), [], 0
        if len(set(labels)) == len(labels):
            break
        while start < len(terms):
            pattern, stop = labels[start : start + width], start + width
            while labels[stop : stop + width] == pattern:
                stop += width
            if stop == start + width:
                folded.append(terms[start])
                start += 1
            else:
                copies = [
                    _group(terms[i : i + width]) for i in range(start, stop, width)
                ]
                folded.append(_unify_copies(copies)._replace(repeated=True))
                start = stop
        terms = tuple(folded)
    return terms


def _unify_copies(copies: Sequence[Term]) -> Term:
    if len(copies) == 1:
        return copies[0]
    mid = len(copies) // 2
    return _unify(
        _unify_copies(copies[:mid]), _unify_copies(copies[mid:]), same_pages=True
    )


def _match_repeated_groups(terms: Wrapper, other: Wrapper) -> Wrapper:
    """Group single occurrences of sequences that appear as repeated groups in `other`."""
    group_labels = {term.label for term in other if term.label.startswith("(")}
    if not group_labels:
        return terms
    grouped, start = [], 0
    while start < len(terms):
        widths = range(2, min(MAX_REPEAT_LENGTH, len(terms) - start) + 1)
        width = next(
            (
                w
                for w in widths
                if _group(terms[start : start + w]).label in group_labels
            ),
            1,
        )
        grouped.append(_group(terms[start : start + width]))
        start += width
    return tuple(grouped)
