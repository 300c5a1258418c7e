"""Tests for URL rules and the Shift-And automaton that matches them. All URLs are synthetic."""

from fnmatch import fnmatchcase

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerloom.llm import queries
from ledgerloom.llm.kernels.shift_and import FIELD_END, compile_globs, first_match
from ledgerloom.llm.queries import URL_RULES
from ledgerloom.llm.url_filter import UrlRule, apply_url_rules
from tests.llm import brute_force
from tests.llm.builders import assert_columns_preserved, with_colliding_columns

GLOB_STRATEGY = st.lists(
    st.sampled_from([*"ab字**?", "[a-b]", "[!a]"]), max_size=5
).map("".join)
FIELD_STRATEGY = st.text("abc字", max_size=4)


@given(
    st.lists(st.tuples(GLOB_STRATEGY, GLOB_STRATEGY), max_size=40),
    st.lists(st.tuples(FIELD_STRATEGY, FIELD_STRATEGY)),
)
def test_automaton_returns_first_matching_glob(globs, subjects):
    def expected_match(subject):
        return next(
            (n for n, g in enumerate(globs) if all(map(fnmatchcase, subject, g))), -1
        )

    encoded = [FIELD_END.join(map(str.encode, subject)) for subject in subjects]
    assert first_match(compile_globs(globs), encoded).tolist() == list(
        map(expected_match, subjects)
    )


def test_state_bits_carry_across_machine_words():
    globs = [(f"{n}{'x' * 150}*y",) for n in range(30)]
    subjects = [f"{n}{'x' * (149 + n % 3)}y".encode() for n in range(30)]
    expected = [n if n % 3 else -1 for n in range(30)]
    assert first_match(compile_globs(globs), subjects).tolist() == expected


def collect_url_verdicts(spark, urls, rules, **options):
    pages = with_colliding_columns(
        spark.createDataFrame(zip(urls), "url string"), "host", "rule"
    )
    return apply_url_rules(pages, rules, **options).collect()


def test_matches_hosts_and_paths_and_handles_malformed_urls(spark):
    long_suffix = "x" * 300_000
    cases = [
        (
            "http://A.Example.ORG/es/1?q#f",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.net/a.com/de/", "example.net", "/a.com/de/", None, "allow"),
        ("x://É.com/de/\n://org/", "É.com", "/de/\n://org/", "com/de/", "block"),
        (f"://com/de/{long_suffix}", "com", f"/de/{long_suffix}", "com/de/", "block"),
        *[(url, "", "", None, "allow") for url in (None, "", "", "example.org/es/")],
    ]
    rows = collect_url_verdicts(spark, [case[0] for case in cases], URL_RULES)
    assert [
        (row.url, row.host, row.path, row.rule, row.verdict) for row in rows
    ] == cases
    assert_columns_preserved(rows)


def test_ties_defaults_and_empty_inputs(spark):
    rules = [UrlRule("allow", "ad?.test", "/a"), UrlRule("block", "ADS.test", "/*")]
    urls = ["http://ads.test/a", "http://www.adx.test/a", "http://other.test/"]
    verdicts = [
        row.verdict for row in collect_url_verdicts(spark, urls, rules, default="block")
    ]
    assert verdicts == ["block", "allow", "block"]
    assert {row.rule for row in collect_url_verdicts(spark, urls, [])} == {None}
    assert collect_url_verdicts(spark, [], rules) == []
    with pytest.raises(ValueError):
        UrlRule("deny", "test")


def test_query_matches_brute_force(spark, corpus, column_of):
    urls = column_of("pages", "url")
    actual = {
        row.page_id: row[1:] for row in queries.url_verdicts(spark, corpus).collect()
    }
    assert actual == {
        n: brute_force.classify_url(url, queries.URL_RULES) for n, url in urls.items()
    }
