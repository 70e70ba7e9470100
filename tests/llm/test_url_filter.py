"""Tests for URL rules against an equivalent regular expression per glob. All URLs are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortcast.errors import InputError
from cohortcast.llm import reports, reports_sql
from cohortcast.llm.settings import SITE_RULES
from cohortcast.llm.url_filter import (
    GlobAutomaton,
    glob_rule,
    classify_urls,
    site_rules,
)
from cohortcast.session import create_small_df
from tests.llm import corpora
from tests.support.comparing import assert_same_rows, get_physical_plan

GLOB_TOKEN_REGEXES = {
    "a": "a",
    "é": "é",
    "/": "/",
    "?": "[^/]",
    "*a": "[^/]*a",
    "**/": ".*/",
    r"\*": r"\*",
}
GLOB_SUFFIX_REGEXES = {"": "", "*": "[^/]*", "**": ".*"}
GLOBS = st.tuples(
    st.lists(st.sampled_from([*GLOB_TOKEN_REGEXES]), max_size=4),
    st.sampled_from([*GLOB_SUFFIX_REGEXES]),
)
TEXTS = st.lists(st.text("aé/*x", max_size=5), min_size=1)
URLS = {
    "x://WWW.Example.com/en/1?x=/#y": (
        "www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "http://É.org/a.net/es/": ("É.org", "/a.net/es/", None, "allow"),
    "x://net/es/http://a.com/": ("net", "/es/http://a.com/", "net/es/", "block"),
    "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
    "http://a.b*d": ("a.b*d", "", "b*d", "block"),
    "http://bad": ("bad", "", None, "allow"),
    f"http://{'a' * 9000}.net/fr/\n": (
        f"{'a' * 9000}.net",
        "/fr/\n",
        "net/fr/",
        "block",
    ),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@settings(deadline=None)
@given(st.lists(GLOBS, max_size=30), TEXTS, st.integers(0, 64))
def test_automaton_matches_regex_reference(globs, texts, padding):
    glob_patterns = [
        "z" * (padding + 1),
        *("".join(tokens) + suffix for tokens, suffix in globs),
    ]
    glob_regexes = [
        "".join(map(GLOB_TOKEN_REGEXES.get, tokens)) + GLOB_SUFFIX_REGEXES[suffix]
        for tokens, suffix in globs
    ]
    regexes = [glob_patterns[0], *glob_regexes, ".*"]
    expected = [
        [bool(re.fullmatch(regex, text)) for regex in regexes].index(True)
        for text in texts
    ]
    assert GlobAutomaton(glob_patterns).first_matches(texts).tolist() == expected


def test_handles_edge_case_urls(spark):
    pages = create_small_df(
        spark, [(url, "old") for url in [*URLS, *URLS]], "url string, host string"
    )
    rules = [*SITE_RULES, *site_rules([("block", "b*d", "")])]
    rows = classify_urls(corpora.with_conflicting_columns(pages), rules).collect()
    assert len(rows) == 2 * len(URLS) and all(row["_fields"] == "mine" for row in rows)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == URLS
    assert {row.verdict for row in classify_urls(pages, [], "block").collect()} == {
        "block"
    }
    assert classify_urls(pages.limit(0), rules).isEmpty()
    with pytest.raises(InputError):
        classify_urls(pages, [glob_rule("maybe", "*")])


def test_report_matches_reference_sql(spark, sample_dir, tmp_path):
    extra_urls = ["x:///a", "http://casino.org/a.js", "http://a.org/casino/b.png"]
    pages = create_small_df(
        spark, list(enumerate([*URLS, *extra_urls])), "page_id long, url string"
    )
    pages.toPandas().to_parquet(tmp_path / "pages.parquet")
    for data_dir in (sample_dir, tmp_path):
        result = reports.url_verdicts(spark, data_dir)
        expected = corpora.run_duckdb(reports_sql.URL_VERDICTS, data_dir, "pages")
        assert_same_rows(result.toArrow(), expected)
        assert "Exchange" not in get_physical_plan(
            result
        ) and "html" not in get_physical_plan(result)
