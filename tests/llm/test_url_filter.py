"""Test URL filtering, checking the glob automaton against regular expressions. All URLs here are synthetic."""

import posixpath
import random
import re

import pyarrow as pa

from epilake.llm import queries
from epilake.llm.url_filter import GlobAutomaton, Rule, classify_urls
from tests.llm.corpus import table, with_clashing_columns
from tests.support import (
    assert_same_table,
    run_sql_definition,
    get_physical_plan,
    to_tuples,
)


def pages(spark, urls):
    rows = [(None, url, 1) for url in urls]
    return with_clashing_columns(
        table(spark, rows, page_id=pa.int64(), url=pa.string(), rule=pa.int8())
    )


def test_url_verdicts_match_sql_definition(spark, data_dir):
    assert_same_table(
        queries.url_verdicts(spark, data_dir),
        run_sql_definition(data_dir, "site_rule_verdicts"),
    )


def test_large_glob_automaton_matches_regex_reference():
    rng = random.Random(0)
    glob_to_regex = {
        "a": "a",
        "b": "b",
        "/": "/",
        "語": "語",
        "?": "[^/]",
        "*a": "[^/]*a",
        "**b": ".*b",
        r"\*": r"\*",
    }
    for _ in range(20):
        rules = [
            (
                rng.choices(list(glob_to_regex), k=rng.randrange(7)),
                rng.choice(["", "*", "**"]),
            )
            for _ in range(90)
        ]
        globs = ["".join(parts) + suffix for parts, suffix in rules] + ["a" * 150 + "*"]
        regexes = [
            "".join(map(glob_to_regex.get, parts)) + ["", "[^/]*", ".*"][len(suffix)]
            for parts, suffix in rules
        ]
        regexes = [re.compile(regex, re.DOTALL) for regex in [*regexes, "a{150}[^/]*"]]
        strings = [
            "".join(rng.choices("aab/語*\n", k=rng.randrange(9))) for _ in range(200)
        ] + ["a" * 149, "a" * 151]
        for start in (0, 80, 90):
            matches = [
                [regex.fullmatch(text) is not None for regex in regexes[start:]]
                for text in strings
            ]
            expected = [row.index(True) if any(row) else -1 for row in matches]
            assert (
                GlobAutomaton(globs[start:]).first_match(strings).tolist() == expected
            )


def test_classifies_edge_case_urls(spark):
    expected = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.com?x=/en/": ("example.com", "", None, "allow"),
        "http://EXAMPLE.com/en/#a/b": (
            "example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "://É.www.example.com/en/\n": (
            "É.www.example.com",
            "/en/\n",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.org/b.net/es/?u=http://c.net/fr/": (
            "a.org",
            "/b.net/es/",
            None,
            "allow",
        ),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        f"http://{'a.' * 20_000}net/fr/": (
            f"{'a.' * 20_000}net",
            "/fr/",
            "net/fr/",
            "block",
        ),
    }
    classified_df = classify_urls(
        pages(spark, [*expected, *expected]), queries.SITE_RULES, resolve=False
    )
    assert (
        to_tuples(classified_df.select("host", "path", "rule", "verdict"))
        == [*expected.values()] * 2
    )
    assert get_physical_plan(classified_df).count(
        "decide("
    ) == 1 and "Exchange" not in get_physical_plan(classified_df)


def test_normalizes_urls_before_matching_rules(spark):
    expected = {
        None: ("", "", "allow"),
        "a.net/es/": ("", "", "allow"),
        "http://a.net": ("a.net", "/", "allow"),
        "http://a.net:80/es/": ("a.net", "/es/", "block"),
        "http://www.example.com@Example.com./en/": ("example.com", "/en/", "block"),
        "http://a.net@b.org/es/": ("b.org", "/es/", "allow"),
        "http://a.%4Eet//x/%2e%2E/./%65s/": ("a.net", "/es/", "block"),
        "http://a.net/es/../en/": ("a.net", "/en/", "allow"),
        "http://a.net/es%2F%2565+%zz%é%": ("a.net", "/es%2F%2565+%zz%é%", "allow"),
        "http://[::1]:8080/..": ("[::1]", "/", "allow"),
        f"http://a.net/{'x/' * 2000}{'../' * 2000}fr/": ("a.net", "/fr/", "block"),
    }
    classified_df = classify_urls(pages(spark, expected), queries.SITE_RULES)
    assert to_tuples(classified_df.select("host", "path", "verdict")) == [
        *expected.values()
    ]


def test_path_normalization_matches_posixpath(spark):
    rng = random.Random(0)
    paths = [
        "/".join(["/x", *rng.choices(["a", "b.", "", ".", "..", "..."], k=8), "end"])
        for _ in range(300)
    ]
    classified_df = classify_urls(
        pages(spark, [f"http://a.org{path}" for path in paths]), []
    )
    assert to_tuples(classified_df.select("path")) == [
        (posixpath.normpath(path),) for path in paths
    ]


def test_rule_precedence_defaults_and_empty_inputs(spark):
    rules = [Rule.glob("block", "**.exe"), Rule.glob("allow", "a.*/**")]
    urls_df = pages(spark, ["http://a.org/x/y.exe", "http://a.org/x", "http://b.org/x"])
    assert to_tuples(
        classify_urls(urls_df, rules, default="ask").select("verdict")
    ) == [("block",), ("allow",), ("ask",)]
    assert (
        to_tuples(classify_urls(urls_df, []).select("rule", "verdict"))
        == [(None, "allow")] * 3
    )
    assert classify_urls(pages(spark, []), rules).isEmpty()
