"""Tests for the sweep-based URL filter against brute-force rule matching. All URLs are synthetic."""

import random
import re

import duckdb

from gapwatch.llm.queries import URL_RULES, url_verdicts
from gapwatch.llm.queries_sql import URL_VERDICTS
from gapwatch.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_url_rules,
    create_rule_table,
)
from gapwatch.schemas import LONG, STRING, schema
from gapwatch.sources.dataset import table_path
from tests.helpers import assert_same_rows, make_dataframe
from tests.llm.corpora import CONFLICTING_COLUMNS, lowercase_ascii

PAGE = schema(page_id=LONG, url=STRING, **dict.fromkeys(CONFLICTING_COLUMNS, STRING))
RULE = schema(host=STRING, path=STRING, verdict=STRING)


def judged(url: str | None, rules: list[Rule], default: str) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = lowercase_ascii(host)
    matching_rules = [
        (
            len(rule.host + rule.path),
            len(rule.host),
            rule.verdict,
            rule.host + rule.path,
        )
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    *_, verdict, rule_name = max(matching_rules, default=(default, None))
    return host, path, rule_name, verdict


def test_url_verdicts_match_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, "pages")).create_view("pages")
        expected = connection.sql(URL_VERDICTS).to_arrow_table()
    result_df = url_verdicts(spark, data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def test_url_and_rule_edge_cases(spark):
    long_path = "/es/" + "é" * 100_000
    cases = [
        ("HTTP://EXAMPLE.com/en/?a#b", "example.com", "/en/", "example.com/en/", BLOCK),
        (
            "x://a.www.example.com/en/1",
            "a.www.example.com",
            "/en/1",
            "www.example.com/en/",
            ALLOW,
        ),
        ("x://myexample.com/en/", "myexample.com", "/en/", "com/", ALLOW),
        ("x://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("x://example.com?/en/", "example.com", "", None, ALLOW),
        ("x://example.net:80/es/", "example.net:80", "/es/", None, ALLOW),
        ("x://É.example/\n://net/fr/", "É.example", "/\n://net/fr/", None, ALLOW),
        (f"://net{long_path}", "net", long_path, "net/es/", BLOCK),
        ("example.com/en/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        *[(None, "", "", None, ALLOW)] * 2,
        ("x://any.test", "any.test", "", "any.test", BLOCK),
    ]
    edge_case_rules = [
        ("ANY.test", None, BLOCK),
        (None, "", BLOCK),
        ("", "", BLOCK),
        ("com", "/E", None),
    ]
    pages_df = make_dataframe(spark, [(None, url) for url, *_ in cases], PAGE)
    result_df = apply_url_rules(
        pages_df, create_rule_table(spark, [*URL_RULES, *edge_case_rules])
    )
    assert_same_rows(result_df, [(None, *expected) for _, *expected in cases])


def test_nested_and_conflicting_rules_with_skewed_hosts(spark, limits):
    limits(group_rows=50, broadcast_rows=20)
    rng = random.Random(5)

    def generate_host() -> str:
        return ".".join(rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, 4)))

    def generate_path(max_length: int) -> str:
        return ("/" + "".join(rng.choices("a/é", k=max_length)))[
            : rng.randint(0, max_length)
        ]

    rules = [
        Rule(generate_host(), generate_path(4), rng.choice([ALLOW, BLOCK]))
        for _ in range(150)
    ]
    urls = [
        f"x://{'b.a' if page_id % 3 else generate_host()}{generate_path(6)}"
        for page_id in range(1500)
    ]
    pages_df = make_dataframe(spark, enumerate(urls), PAGE)
    assert_same_rows(
        apply_url_rules(pages_df, make_dataframe(spark, rules, RULE), default=BLOCK),
        [(page_id, *judged(url, rules, BLOCK)) for page_id, url in enumerate(urls)],
    )


def test_empty_pages_or_rules(spark):
    assert apply_url_rules(
        make_dataframe(spark, [], PAGE), create_rule_table(spark, URL_RULES)
    ).isEmpty()
    unmatched_df = apply_url_rules(
        make_dataframe(spark, [(1, "x://a/b")], PAGE), create_rule_table(spark, [])
    )
    assert_same_rows(unmatched_df, [(1, "a", "/b", None, ALLOW)])
