"""Test the URL filter's range join against brute-force rule matching. All hosts are synthetic."""

import random
import re

import pytest

from hoopmart.llm import queries
from hoopmart.llm.prefix_join import with_enclosing_prefixes
from hoopmart.llm.url_filter import apply_url_rules
from hoopmart.operators.lineage import Scratch
from tests.llm.corpus import (
    assert_colliding_columns_unchanged,
    assert_runs_in_the_jvm,
    read_sample_table,
    with_colliding_columns,
)
from tests.support.league import create_df, values
from tests.support.session import NO_BROADCAST_CONF, settings

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"
RESULT_COLUMNS = ("page_id", "host", "path", "rule", "verdict")
MANY_PARTITIONS_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.coalescePartitions.enabled": "false"
}


def find_longest_matching_rule(host: str, path: str, rules: list[tuple]) -> tuple:
    matches = [
        (len(rule_host + path_prefix), len(rule_host), rule_host + path_prefix, verdict)
        for rule_host, path_prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    return max(matches, default=(0, 0, None, "allow"))[2:]


def reference_verdict(url: str | None, rules: list[tuple]) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    rule, verdict = find_longest_matching_rule(host, path, rules)
    if rule is None:
        normalized_host = host.rpartition("@")[2].partition(":")[0].removesuffix(".")
        _, verdict = find_longest_matching_rule(normalized_host, path, rules)
    return host, path, rule, verdict


def test_prefix_join_finds_all_prefixes_with_skewed_keys(spark):
    rng = random.Random(17)
    prefixes = {"".join(rng.choices("ab😀", k=rng.randint(1, 4))) for _ in range(25)}
    keys = ["".join(rng.choices("ab😀\uffff", k=rng.randint(0, 6))) for _ in range(400)]
    keys += ["abab"] * 200
    with settings(spark, MANY_PARTITIONS_CONF), Scratch(spark) as scratch:
        keys_df = create_df(spark, "n int, key string", list(enumerate(keys)))
        prefixes_df = create_df(spark, "key string", list(zip(prefixes)))
        joined_df = with_enclosing_prefixes(keys_df, prefixes_df, scratch)
        assert_runs_in_the_jvm(joined_df)
        assert len(joined_df.inputFiles()) == 8
        actual = [
            matched_prefixes
            for _, matched_prefixes in values(joined_df, "n", "stack.key")
        ]
    assert actual == [sorted(filter(key.startswith, prefixes)) for key in keys]


def test_nested_rules_match_brute_force(spark):
    rng = random.Random(18)

    def generate_host(max_labels: int) -> str:
        return ".".join(
            rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, max_labels))
        )

    def generate_path(max_segments: int) -> str:
        return "".join(rng.choices(["/", "/x", "/xy"], k=rng.randint(0, max_segments)))

    rules = [
        (generate_host(3), generate_path(2), rng.choice(["allow", "block"]))
        for _ in range(60)
    ]
    urls = [
        f"http://{generate_host(4)}{generate_path(3)}{rng.choice(['', '?q=/x', '#/x'])}"
        for _ in range(500)
    ]
    urls += [
        None,
        "",
        "a.b/x",
        "://",
        "x://A.É.B?/x",
        "x://a:80/",
        "x://.a./",
        "x://b/y://a/\n",
    ]
    with settings(spark, MANY_PARTITIONS_CONF):
        result_df = apply_url_rules(
            create_df(spark, PAGES, list(enumerate(urls))),
            create_df(spark, RULES, rules),
        )
        actual = values(result_df, *RESULT_COLUMNS)
    assert actual == [(n, *reference_verdict(url, rules)) for n, url in enumerate(urls)]


def test_handles_edge_case_rules_duplicate_pages_and_colliding_columns(spark):
    rules = [("Shop.Test", None, "allow"), (None, "/", "allow"), ("", "", "allow")]
    rules.append(("test", "", None))
    rows = [(None, "http://my.shop.test")] * 2 + [(1, "http://myshop.test/"), (2, None)]
    pages_df = create_df(spark, PAGES, rows).selectExpr("*", "1 AS host", "2 AS rule")
    result_df = apply_url_rules(
        with_colliding_columns(pages_df),
        create_df(spark, RULES, rules),
        default="block",
    )
    assert values(result_df, *RESULT_COLUMNS) == [
        *[(None, "my.shop.test", "", "shop.test", "allow")] * 2,
        (1, "myshop.test", "/", None, "block"),
        (2, "", "", None, "block"),
    ]
    assert_colliding_columns_unchanged(result_df)


def test_port_credentials_or_trailing_dot_do_not_bypass_block_rule(spark):
    rules = [("spam.test", "/", "block"), ("good.spam.test", "/", "allow")]
    rules.append(("spam.test:81", "/", "allow"))
    # The credentials are dummy test values.
    hosts = [
        "spam.test:8080",
        "www.spam.test.",
        "me:p@ss@spam.test.:",
        "good.spam.test:80",
    ]
    hosts += ["spam.test:81", "spam.test@other.test", "." * 50_000]
    pages_df = create_df(
        spark, PAGES, [(n, f"http://{host}/x") for n, host in enumerate(hosts)]
    )
    assert values(
        apply_url_rules(pages_df, create_df(spark, RULES, rules)),
        "page_id",
        "rule",
        "verdict",
    ) == [
        (0, None, "block"),
        (1, None, "block"),
        (2, None, "block"),
        (3, None, "allow"),
        (4, "spam.test:81/", "allow"),
        (5, None, "allow"),
        (6, None, "allow"),
    ]


@pytest.mark.parametrize("pages", [[], [(1, "x://a/")]])
def test_empty_rules_allow_all_pages(spark, pages):
    result_df = apply_url_rules(
        create_df(spark, PAGES, pages), create_df(spark, RULES, [])
    )
    assert values(result_df, "verdict") == ["allow"] * len(pages)


def test_sample_page_verdicts_match_brute_force(spark, samples):
    rules = [tuple(rule.values()) for rule in queries.URL_RULES]
    pages = read_sample_table(samples, "sf0.1", "pages").itertuples()
    expected = sorted(
        (page.page_id, *reference_verdict(page.url, rules)) for page in pages
    )
    assert values(queries.url_verdicts(spark, samples / "sf0.1")) == expected
    assert {row[3] for row in expected} == {
        None,
        "com/",
        "example.com/en/",
        "net/es/",
        "net/fr/",
    }


def test_longer_allow_rule_overrides_shorter_block_rule(spark, tmp_path):
    urls = [
        "x://a.www.example.com/en/1",
        "x://awww.example.com/en/1",
        "x://example.com/en",
    ]
    create_df(spark, PAGES, list(enumerate(urls))).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert values(
        queries.url_verdicts(spark, tmp_path), "page_id", "rule", "verdict"
    ) == [
        (0, "www.example.com/en/", "allow"),
        (1, "example.com/en/", "block"),
        (2, "com/", "allow"),
    ]
