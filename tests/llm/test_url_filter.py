"""Compare URL rule matching with a brute-force reference. All URLs are synthetic."""

import random
from collections import Counter

from tests.llm.support import (
    assert_matches_documented_sql,
    with_conflicting_columns,
    write_corpus_folder,
)
from tests.support import MANY_PARTITIONS_CONF, to_multiset, create_df
from tickloom.llm import queries, url_filter

EXPECTED_URL_RESULTS = {
    "https://WWW.Example.NET/en/a?b#c": (
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://example.network/": ("example.network", "/", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "http://example.com?to=http://a.net/": ("example.com", "", None, "allow"),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "x://É.example.com/de/\n😀": (
        "É.example.com",
        "/de/\n😀",
        "example.com/de/",
        "block",
    ),
    "://a.org/fr/"
    + "x" * 100_000: ("a.org", "/fr/" + "x" * 100_000, "org/fr/", "allow"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_url_verdicts_on_known_urls_with_duplicates_and_null_ids(spark, tmp_path):
    pages = [
        (page_id, url, None) for url in EXPECTED_URL_RESULTS for page_id in (1, 1, None)
    ]
    data_dir = write_corpus_folder(tmp_path, pages=pages)
    assert to_multiset(queries.url_verdicts(spark, data_dir)) == Counter(
        (page_id, *EXPECTED_URL_RESULTS[url]) for page_id, url, _ in pages
    )
    assert_matches_documented_sql(spark, queries.url_verdicts, data_dir)


def test_url_verdicts_matches_sql_on_sample_pages(spark, sample_dir):
    assert_matches_documented_sql(spark, queries.url_verdicts, sample_dir)


def test_deeply_nested_rules_match_brute_force_across_partitions(spark, settings):
    settings(MANY_PARTITIONS_CONF)
    rng = random.Random(5)

    def generate_url_parts(min_path_length: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "ab", "a-", "é"], k=rng.randint(1, 4)))
        return (
            host,
            ("/" + "".join(rng.choices("x/\U0010ffff", k=5)))[
                : rng.randint(min_path_length, 6)
            ],
        )

    def find_longest_match(host: str, path: str) -> tuple:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        ranked = sorted(
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for verdict, domain, prefix in matching_rules
        )
        return ranked[-1][2:] if ranked else (None, "block")

    rules = [
        (rng.choice(["allow", "block"]), *generate_url_parts(0)) for _ in range(300)
    ]
    url_parts = [generate_url_parts(0) for _ in range(1000)] + [
        ("a.ab.a", generate_url_parts(1)[1]) for _ in range(500)
    ]
    pages_df = with_conflicting_columns(
        create_df(
            spark, "url string", [(f"http://{host}{path}",) for host, path in url_parts]
        )
    )
    invalid_rules = [("block", None, "/"), (None, "a", "/xx"), ("block", "a/x", "")]
    rules_df = create_df(
        spark, "verdict string, host string, path string", rules + invalid_rules
    )
    verdicts_df = url_filter.apply_url_rules(pages_df, rules_df, default="block")
    assert to_multiset(verdicts_df, "host", "path", "rule", "verdict") == Counter(
        (*parts, *find_longest_match(*parts)) for parts in url_parts
    )


def test_empty_rules_use_default_verdict(spark):
    verdicts_df = url_filter.apply_url_rules(
        create_df(spark, "url string", [("http://a.net/",)]),
        url_filter.create_rules_df(spark, []),
    )
    assert to_multiset(verdicts_df, "rule", "verdict") == {(None, "allow"): 1}
