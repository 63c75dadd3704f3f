"""Test the glob automaton against regexes, and site rules against hand-written cases."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from hitmeter.llm import jobs, jobs_sql, url_filter
from hitmeter.llm.url_filter import GlobAutomaton, Rule
from tests.llm.support import run_sql
from tests.support import to_multiset, write_parquet

PAGES_SCHEMA = "page_id BIGINT, url STRING, host INT, judged INT"
GLOB_TO_REGEX = {"**": ".*", "*": "[^/]*", "?": "[^/]", "\\*": r"\*", ".": r"\."}

# Synthetic URLs with their expected host, path, matching rule and verdict.
URL_FILTER_CASES = [
    (None, "", "", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("http://example.org", "example.org", "", None, "allow"),
    ("http://ORG/", "org", "/", "org/", "allow"),
    ("http://borg/", "borg", "/", None, "allow"),
    (
        "http://É.Example.org/es/x?y#z",
        "É.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    ("http://anexample.org/es/", "anexample.org", "/es/", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://example.org/en/19", "example.org", "/en/19", "example.org/en/1", "block"),
    ("http://a.net/b.com/de/", "a.net", "/b.com/de/", None, "allow"),
    ("http://a.net?next=http://b.com/de/", "a.net", "", None, "allow"),
    ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
    (
        "://a.com/de/\n" + "x" * 20_000,
        "a.com",
        "/de/\n" + "x" * 20_000,
        "com/de/",
        "block",
    ),
    ("http://my-casino.com/fr/", "my-casino.com", "/fr/", "com/fr/", "allow"),
    ("http://my-casino.com/en/", "my-casino.com", "/en/", None, "block"),
    ("http://a.com/casino", "a.com", "/casino", None, "allow"),
]


@pytest.mark.parametrize("glob_count", [0, 3, 200])
def test_automaton_returns_first_matching_glob(monkeypatch, glob_count):
    monkeypatch.setattr(url_filter, "STATE_WORDS_AT_ONCE", 1_000)
    rng = random.Random(glob_count)
    fragments = [
        ["a"],
        ["é"],
        ["/"],
        ["."],
        ["?"],
        ["\\*"],
        ["a", "*"],
        ["?", "*"],
        ["/", "**"],
    ]
    globs = [
        rng.choice([[], ["*"], ["**"]])
        + sum(rng.choices(fragments, k=rng.randint(2, 6)), [])
        for _ in range(glob_count)
    ]
    inputs = ["".join(rng.choices("aé/.*", k=rng.randint(0, 7))) for _ in range(2_000)]
    patterns = [
        re.compile("".join(GLOB_TO_REGEX.get(s, s) for s in glob)) for glob in globs
    ]
    match_indices = GlobAutomaton(list(map("".join, globs))).first_match(
        pa.array(inputs)
    )
    assert match_indices.tolist() == [
        next(
            (i for i, pattern in enumerate(patterns) if pattern.fullmatch(text)),
            glob_count,
        )
        for text in inputs
    ]


def test_site_rule_treats_wildcards_as_literals():
    globs = [Rule.site("block", prefix).glob for prefix in ("a.com/*", "B.com/")]
    inputs = pa.array([".a.com/*x", ".a.com/x", ".w.b.com/", ".b.community/"])
    assert GlobAutomaton(globs).first_match(inputs).tolist() == [0, 2, 1, 2]


@pytest.mark.parametrize("copies", [2, 0])
def test_applies_longest_matching_rule_with_spam_list_fallback(spark, tmp_path, copies):
    rows = [
        (page_id or None, case[0], 0, 0)
        for page_id, case in enumerate(URL_FILTER_CASES)
    ]
    write_parquet(tmp_path / "pages.parquet", PAGES_SCHEMA, rows * copies)
    verdicts_df = jobs.url_verdicts(spark, str(tmp_path)).drop("spam_pattern")
    expected = [
        (page_id or None, *case[1:]) for page_id, case in enumerate(URL_FILTER_CASES)
    ]
    assert to_multiset(verdicts_df) == Counter(expected * copies)


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_sql(medium_dir, jobs_sql.URL_VERDICTS)
    assert to_multiset(jobs.url_verdicts(spark, medium_dir)) == Counter(expected)
