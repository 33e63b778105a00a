"""Tests for URL filtering against brute-force rule matching. All URLs are synthetic."""

import random
from itertools import product

import pytest

from tests.llm.support import run_sql, table, add_conflicting_columns
from tests.support import assert_same_table, values
from tickloom.llm.queries import URL_RULES
from tickloom.llm.queries_sql import URL_VERDICTS
from tickloom.llm.url_filter import apply_url_rules, create_rules_df

PAGE_SCHEMA = "page_id bigint, url string"
RULE_SCHEMA = "verdict string, host string, path string"


def test_parsing_and_verdicts_match_sql_for_edge_case_urls(spark):
    hosts = ["WWW.Example.COM", "a.www.example.com", "notexample.com", "com", ".net"]
    hosts += ["x.net:80", "u@x.net", "É.com", ""]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/",
        "/fr/a?b=/es/",
        "?q=://y.com/",
        "#/en/",
        "//en/",
        "/es/\n",
    ]
    urls = [f"https://{host}{path}" for host, path in product(hosts, paths)]
    urls += [
        None,
        "",
        "example.com/en/",
        "://x.com/",
        f"x://{'a.' * 20_000}net/es/{'b/' * 20_000}",
        "x://a.com./",
    ]
    pages = table(spark, PAGE_SCHEMA, enumerate(urls))
    result = apply_url_rules(
        add_conflicting_columns(pages), create_rules_df(spark, URL_RULES)
    )
    assert_same_table(result.drop("url"), run_sql(URL_VERDICTS, pages=pages))


@pytest.mark.parametrize("broadcast", [True, False])
def test_hash_prefix_collisions_do_not_affect_verdicts(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "cc"], k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.choices("xy/", k=5)))[: rng.randint(0, 6)]

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(300)
    ]
    url_parts = [generate_host_and_path() for _ in range(500)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        candidates = [
            (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
            for verdict, domain, path_prefix in matching_rules
        ]
        expected.append((page_id, *max(candidates, default=(0, 0, "block", None))[2:]))
    pages = table(
        spark,
        PAGE_SCHEMA,
        enumerate(f"http://{host}{path}" for host, path in url_parts),
    )
    result = apply_url_rules(
        pages, table(spark, RULE_SCHEMA, rules), default="block", prefix_bytes=1
    )
    assert values(result, "page_id", "verdict", "rule") == expected


def test_handles_nulls_duplicates_and_empty_tables(spark):
    pages = table(
        spark,
        PAGE_SCHEMA,
        [(1, "x://a.org"), (1, "x://a.org"), (None, "x://b.org/c"), (None, None)],
    )
    rules = [
        ("block", "A.org", None),
        ("allow", "a.org", ""),
        (None, "b.org", "/"),
        ("block", None, "/"),
    ]
    result = apply_url_rules(pages, table(spark, RULE_SCHEMA, rules))
    assert values(result, "page_id", "rule", "verdict") == [
        *[(None, None, "allow")] * 2,
        (1, "a.org", "block"),
    ]
    assert (
        values(apply_url_rules(pages, create_rules_df(spark, [])), "verdict")
        == ["allow"] * 3
    )
    assert apply_url_rules(pages.limit(0), create_rules_df(spark, URL_RULES)).isEmpty()
    with pytest.raises(ValueError, match="deny a.org"):
        apply_url_rules(pages, create_rules_df(spark, [("deny", "a.org", "/")]))


def test_url_variants_match_rules_after_canonicalization(spark):
    expected = {
        "http://me@work@X.net.:8080/es/": ("x.net", "/es/", "block"),
        "http://x.net//./en/../%65s//a+b%2B": ("x.net", "/es/a+b+", "block"),
        "http://x.net/../../fr/a/..": ("x.net", "/fr/", "block"),
        "http://x.net/es/100%": ("x.net", "/es/100%", "block"),
        f"http://x.net/{'a/' * 2_000}{'../' * 2_000}es/": ("x.net", "/es/", "block"),
        "http://x.net/es/../en/": ("x.net", "/en/", "allow"),
        "http://www.example.com@example.com/en/": ("example.com", "/en/", "block"),
        "http://[::1]:80?q": ("[::1]", "/", "allow"),
        "no address": ("", "", "allow"),
        None: ("", "", "allow"),
    }
    result = apply_url_rules(
        table(spark, PAGE_SCHEMA, enumerate(expected)),
        create_rules_df(spark, URL_RULES),
        canonical=True,
    )
    assert {
        url: tuple(fields)
        for url, *fields in values(result, "url", "host", "path", "verdict")
    } == expected
