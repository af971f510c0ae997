"""Test the URL rule trie against a linear scan of all rules. All hosts are fictional."""

import random
from collections import Counter

import pytest

from haulbook.llm.queries import URL_RULES
from haulbook.llm.url_filter import RuleTrie, apply_url_rules
from tests.llm.support import collect_row_counts, with_clashing_columns

LONG_PATH = "/en" * 50_000
CASES = {
    "https://Shop.EXAMPLE.net/en/a?x=/de/": (
        "shop.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://example.net/en": ("example.net", "/en", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://example.net#/en/": ("example.net", "", None, "allow"),
    "http://É.example.com/de/?to=http://a.org/fr/": (
        "É.example.com",
        "/de/",
        "example.com/de/",
        "block",
    ),
    "http://a.planet/": ("a.planet", "/", None, "allow"),
    "://org/fr/\n": ("org", "/fr/\n", "org/fr/", "allow"),
    f"x://example.net{LONG_PATH}": (
        "example.net",
        LONG_PATH,
        "example.net/en/",
        "allow",
    ),
    "example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def run_url_filter(spark, urls, rules, **options):
    pages_df = spark.createDataFrame(
        [(url, 1, 2) for url in urls], "url string, host int, rule int"
    )
    rules_df = spark.createDataFrame(rules, "host string, path string, verdict string")
    return apply_url_rules(with_clashing_columns(pages_df), rules_df, **options)


def test_trie_finds_longest_matching_rule():
    rng = random.Random(0)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, ("/" + "".join(rng.choices("xy/", k=5)))[: rng.randint(0, 6)]

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(60)
    ]
    trie = RuleTrie(rules)
    for host, path in (random_host_and_path() for _ in range(3000)):
        matches = [
            (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
            for domain, path_prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        assert trie.longest_match(host + path) == max(matches, default=None)


@pytest.mark.parametrize("max_broadcast_bytes", [10**6, 4000])
def test_edge_case_urls_get_same_verdicts_with_single_or_sharded_trie(
    spark, max_broadcast_bytes
):
    rules = [
        *URL_RULES,
        URL_RULES[0],
        (None, "/", "block"),
        ("deep.test", "/a" * 5000, "block"),
    ]
    result_df = run_url_filter(
        spark, [*CASES] * 2, rules, max_broadcast_bytes=max_broadcast_bytes
    )
    expected = Counter({(url, *result, "extra"): 2 for url, result in CASES.items()})
    assert (
        collect_row_counts(result_df, "url", "host", "path", "rule", "verdict", "best")
        == expected
    )


def test_block_wins_ties_and_unmatched_urls_use_default(spark):
    rules = [("A.org", None, "allow"), ("b.org", "/", "allow"), ("b.org", "/", "block")]
    result_df = run_url_filter(
        spark, ["x://a.org", "x://b.org/", "x://c.org/"], rules, default="block"
    )
    assert set(collect_row_counts(result_df, "rule", "verdict")) == {
        ("a.org", "allow"),
        ("b.org/", "block"),
        (None, "block"),
    }


def test_empty_tables_and_unknown_verdicts(spark):
    assert run_url_filter(spark, [], list(URL_RULES)).isEmpty()
    assert collect_row_counts(
        run_url_filter(spark, ["x://a.net/"], []), "rule", "verdict"
    ) == {(None, "allow"): 1}
    with pytest.raises(ValueError, match="verdict must be one of allow, block"):
        run_url_filter(spark, [], [("net", "/", "maybe")])
