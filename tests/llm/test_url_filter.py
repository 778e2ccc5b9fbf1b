"""Test URL filtering and compare the Shift-And automaton against regular expressions."""

import re
from random import Random

import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df
from vaultweave.llm.jobs import SITE_RULES
from vaultweave.llm.url_filter import (
    ALLOW,
    BLOCK,
    GlobAutomaton,
    UrlRule,
    classify_urls,
)


def pages(urls):
    return make_df("url string", [(url,) for url in urls])


def as_regex(glob):
    def translate(token):
        return {"?": "[^/]", "*": "[^/]*"}.get(
            token, ".*" if token.startswith("**") else re.escape(token[-1])
        )

    return re.compile(
        "".join(map(translate, re.findall(r"\\.|\*+|.", glob))), re.DOTALL
    )


@pytest.mark.parametrize("count", [0, 1, 12, 400])
def test_finds_first_matching_glob_across_machine_words(count):
    rng = Random(count)
    tokens = [*"aabb//é?*", "**", r"\*"]
    globs = ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(count)]
    globs.sort(key=len, reverse=True)
    texts = ["".join(rng.choices("ab/é*", k=rng.randrange(9))) for _ in range(3000)]
    patterns = list(map(as_regex, globs))
    expected = [
        next(
            (i for i, pattern in enumerate(patterns) if pattern.fullmatch(text)), count
        )
        for text in texts
    ]
    assert (
        GlobAutomaton(globs).first_matches([text.encode() for text in texts]).tolist()
        == expected
    )


def test_matches_glob_longer_than_machine_word():
    automaton = GlobAutomaton(["a" * 100 + "*" + "b" * 100])
    assert automaton.first_matches(
        [b"a" * 150 + b"b" * 100, b"a" * 99 + b"b" * 150]
    ).tolist() == [0, 1]


def test_longest_site_rule_takes_precedence():
    long_path = "/es/" + "x" * 50_000
    cases = [
        (
            "https://WWW.Example.com/en/a?b#c",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        (
            "http://awww.example.com/en/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://example.com?/en/", "example.com", "", None, ALLOW),
        ("http://a.org/b.net/es/", "a.org", "/b.net/es/", None, ALLOW),
        ("http://internet/es/", "internet", "/es/", None, ALLOW),
        ("a?b://É.NET/fr/x://y\nz", "É.net", "/fr/x://y\nz", "net/fr/", BLOCK),
        (f"://net{long_path}", "net", long_path, "net/es/", BLOCK),
        ("example.com/en/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    assert_rows_equal(
        classify_urls(pages(case[0] for case in cases), SITE_RULES), cases
    )


def test_glob_rule_tie_breaking_and_default_verdict():
    rules = [
        UrlRule.glob(ALLOW, "*.org/**.pdf"),
        UrlRule.glob(BLOCK, "a.org/**.p?f"),
        UrlRule.site(ALLOW, "b.net"),
    ]
    urls = ["x://a.org/1/2.pdf", "x://a.org/2.pgf", "x://b.net", "x://b.network/"]
    verdicts_df = classify_urls(pages(urls), rules, default=BLOCK).select(
        "url", "verdict"
    )
    assert_rows_equal(verdicts_df, zip(urls, [ALLOW, BLOCK, ALLOW, BLOCK], strict=True))


def test_handles_conflicting_columns_empty_rules_and_empty_input():
    assert_conflicting_columns_preserved(
        classify_urls(with_conflicting_columns(pages(["x://a.com/"])), []), ["host"]
    )
    assert classify_urls(pages([]), SITE_RULES).count() == 0
