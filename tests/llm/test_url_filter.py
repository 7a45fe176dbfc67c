"""Listed rules take precedence, and mining returns exactly the minimal rules with enough support and confidence."""

import itertools
import random

import pytest
from pyspark.sql.functions import lit

from tenantframe.llm import jobs
from tenantframe.llm.url_filter import (
    LISTED_RULES_SCHEMA,
    MINED_RULES_SCHEMA,
    filter_urls,
    mine_block_rules,
)
from tests.support import collect_sorted


def test_parses_host_and_path_and_applies_longest_listed_rule(frame):
    cases = {
        "https://A.Example.NET/en/x?y#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://a.net?/en/": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://planet/ftp://a.net/\n": ("planet", "/ftp://a.net/\n", None, "allow"),
        "http://É.org/fr/cheap/pills": ("É.org", "/fr/cheap/pills", "org/fr/", "allow"),
        "http://a.org/es/Pills-4-cheap": ("a.org", "/es/Pills-4-cheap", None, "block"),
        "http://cheap.org/pills": ("cheap.org", "/pills", None, "allow"),
        f"http://{'a.' * 50_000}org/": ("a." * 50_000 + "org", "/", None, "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = frame("n int, url string", *enumerate(cases), *enumerate(cases))
    colliding_columns_df = pages_df.withColumns(
        dict.fromkeys(
            ["host", "rule", "verdict", "tokens", "row", "confidence"], lit(1)
        )
    )
    mined_rules_df = frame(
        MINED_RULES_SCHEMA, ("path:pills", ["path:cheap", "path:pills"], 1.0, 0.1)
    )
    result_df = filter_urls(
        colliding_columns_df,
        frame(LISTED_RULES_SCHEMA, *jobs.URL_RULES),
        mined_rules_df,
    )
    expected = [
        (n, *case, 1) for n, case in enumerate(cases.values()) for _ in range(2)
    ]
    assert (
        collect_sorted(result_df, "n", "host", "path", "rule", "verdict", "tokens")
        == expected
    )


@pytest.mark.parametrize("basket_tokens", [10, 3])
def test_mined_rules_match_brute_force(frame, basket_tokens):
    rng = random.Random(4)
    words = "a b c d e f g".split()
    baskets = [set(rng.sample(words, rng.randint(0, 5))) for _ in range(400)]
    labels = [
        ({"a", "b"} <= basket or {"c", "d", "e"} <= basket or "g" in basket)
        and rng.random() < 0.97
        for basket in baskets
    ]
    expected = {}
    for rule in (
        rule for size in (1, 2, 3) for rule in itertools.combinations(words, size)
    ):
        matched_labels = [
            blocked
            for basket, blocked in zip(baskets, labels)
            if basket.issuperset(rule)
        ]
        if sum(matched_labels) >= max(8, 0.9 * len(matched_labels)) and not any(
            set(rule).issuperset(shorter_rule) for shorter_rule in expected
        ):
            expected[rule] = pytest.approx(
                (sum(matched_labels) / len(matched_labels), sum(matched_labels) / 400)
            )

    urls = [f"http://1/{'-'.join(basket)}" for basket in baskets]
    labelled_df = frame(
        "url string, blocked boolean", *zip(urls, labels), ("http://1/a-b", None)
    )
    rules = mine_block_rules(
        labelled_df, min_support=0.02, min_confidence=0.9, basket_tokens=basket_tokens
    ).collect()
    assert len(rules) == len(expected)
    assert {len(rule.tokens) for rule in rules} == {1, 2, 3}
    assert {
        tuple(token[-1] for token in rule.tokens): rule[2:] for rule in rules
    } == expected


@pytest.mark.parametrize(("words", "basket_tokens"), [("abcd", 10), ("abcde", 3)])
def test_mined_rule_length_is_not_capped(frame, words, basket_tokens):
    allowed_rows = [
        ("http://1/" + "-".join(words.replace(word, "")), False) for word in words
    ]
    labelled_df = frame(
        "url string, blocked boolean",
        *[("http://1/" + "-".join(words), True), *allowed_rows] * 3,
    )
    rules_df = mine_block_rules(labelled_df, basket_tokens=basket_tokens)
    assert [rule.tokens for rule in rules_df.collect()] == [
        [f"path:{word}" for word in words]
    ]
    result_df = filter_urls(labelled_df, frame(LISTED_RULES_SCHEMA), rules_df)
    assert set(collect_sorted(result_df, "blocked", "verdict")) == {
        (True, "block"),
        (False, "allow"),
    }


def test_mining_cost_is_bounded_for_repeated_url_with_many_tokens(frame):
    long_url = "http://spam.test/" + "/".join(
        map("".join, itertools.product("abcdefghij", repeat=2))
    )
    labelled_df = frame(
        "url string, blocked boolean",
        *[(long_url, True), ("http://ham.test/", False), (None, False)] * 9,
    )
    result_df = filter_urls(
        labelled_df, frame(LISTED_RULES_SCHEMA), mine_block_rules(labelled_df)
    )
    assert set(collect_sorted(result_df, "blocked", "verdict")) == {
        (True, "block"),
        (False, "allow"),
    }


def test_finds_rule_among_least_predictive_tokens_of_long_url(frame):
    long_prefix = "http://1/" + "/".join(
        map("".join, itertools.product("abcdefg", repeat=2))
    )
    allowed_urls = [
        f"{long_prefix}/free",
        f"{long_prefix}/spins",
        *["http://1/free", "http://1/spins"] * 3,
    ]
    rows = [
        (f"{long_prefix}/free/spins", True),
        *((url, False) for url in allowed_urls),
    ] * 4
    rules = mine_block_rules(frame("url string, blocked boolean", *rows)).collect()
    assert [(rule.tokens, rule.confidence) for rule in rules] == [
        (["path:free", "path:spins"], 1.0)
    ]
