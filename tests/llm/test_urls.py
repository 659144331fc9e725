"""Tests for URL rules and the character n-gram models trained on their verdicts. All URLs are synthetic."""

import math
from collections import Counter, defaultdict

import pytest

from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.conftest import preserves_extra_columns
from tests.llm.texts import words
from videolake.llm.queries import URL_RULES
from videolake.llm.urls import UrlRule, classify_urls, match_rule

PAGES_SCHEMA = "page_id bigint, url string"
RULES = [UrlRule("allow", "good.example"), UrlRule("block", "bad.example")]


def make_article_url(host: str, seed: int) -> str:
    return f"https://{host}/articles/{'-'.join(words(4, seed))}"


def make_ad_url(host: str, seed: int) -> str:
    return f"http://{host}/win-prize?click={seed * 7919}&ref={seed * 104_729}"


def test_longest_matching_rule_takes_precedence(evaluate):
    cases = {
        "https://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "https://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com?next=/en/": ("example.com", "", None, None),
        "https://example.com:80/en/": ("example.com:80", "/en/", None, None),
        "x/y://net/es/http://com/\n": ("net", "/es/http://com/\n", "net/es/", "block"),
        "://É.net/fr": ("É.net", "/fr", None, None),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    assert list(
        map(tuple, evaluate(lambda url: match_rule(url, URL_RULES), cases))
    ) == list(cases.values())


def test_block_rule_takes_precedence_on_tie(evaluate):
    rules = [UrlRule("allow", "a.example"), UrlRule("block", "a.example")]
    assert evaluate(
        lambda url: match_rule(url, rules)["verdict"], ["http://a.example/"]
    ) == ["block"]


def test_unmatched_urls_are_classified_by_model(frame, with_extras, any_skew):
    train_urls = [
        url
        for seed in range(60)
        for url in (
            make_article_url("good.example", seed),
            make_ad_url("bad.example", seed),
        )
    ]
    expected = {
        make_article_url("new.example", 100): "allow",
        make_ad_url("new.example", 100): "block",
        make_ad_url("good.example", 100): "allow",
        make_ad_url("new.example", 100) + "&click=123" * 5000: "block",
    }
    urls = [*train_urls, *expected, *expected, None, "", "🎻"]
    classified_df = classify_urls(
        with_extras(
            frame(PAGES_SCHEMA, [(None, url) for url in urls]),
            "verdict",
            "Host",
            "gram",
        ),
        RULES,
    )
    rows = classified_df.collect()
    assert (
        len(rows) == len(urls)
        and preserves_extra_columns(rows)
        and "Python" not in get_physical_plan(classified_df)
    )
    assert all(
        row.verdict in ("allow", "block") and 0 <= row.block_probability <= 1
        for row in rows
    )
    assert {row.url: row.verdict for row in rows if row.url in expected} == expected


def test_log_ratio_matches_reference_witten_bell_models(frame):
    def extract_ngrams(url: str) -> list[tuple[str, str]]:
        padded = f"\x02\x02{url}\x03"
        return [(padded[i - 2 : i], padded[i]) for i in range(2, len(padded))]

    def mean_log_likelihood(url: str, train_url: str) -> float:
        counts_by_context = defaultdict(Counter)
        for context, char in extract_ngrams(train_url):
            for order in range(3):
                counts_by_context[context[2 - order :]][char] += 1
        total = 0.0
        for context, char in extract_ngrams(url):
            probability = 1 / 256
            for counts in (
                counts_by_context[context[2 - order :]] for order in range(3)
            ):
                if counts.total() >= 2:
                    probability = (counts[char] + len(counts) * probability) / (
                        counts.total() + len(counts)
                    )
            total += math.log(probability)
        return total / len(extract_ngrams(url))

    urls = [
        make_article_url("good.example", 1),
        make_ad_url("bad.example", 1),
        make_article_url("new.example", 2),
    ]
    for row in classify_urls(
        frame(PAGES_SCHEMA, enumerate(urls)), RULES, max_order=2
    ).collect():
        expected = mean_log_likelihood(row.url, urls[1]) - mean_log_likelihood(
            row.url, urls[0]
        )
        assert row.log_ratio == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize("rules", [[], RULES[1:]])
def test_only_rules_block_when_training_data_is_insufficient(frame, rules):
    classified_df = classify_urls(
        frame(
            PAGES_SCHEMA,
            [(1, make_ad_url("bad.example", 1)), (2, make_ad_url("new.example", 1))],
        ),
        rules,
    )
    assert_same_rows(
        classified_df.select("page_id", "verdict"),
        [(1, "block" if rules else "allow"), (2, "allow")],
    )


def test_handles_empty_input(frame):
    assert classify_urls(frame(PAGES_SCHEMA, []), RULES).isEmpty()
