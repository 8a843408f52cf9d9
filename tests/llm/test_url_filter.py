import posixpath
import random
from urllib.parse import unquote, urlsplit

import pytest
from pyspark.sql.functions import col, lit

from peerloom.llm import jobs
from peerloom.llm.url_filter import Rule, canonical_url, evaluate_urls
from tests.llm.support import in_order, get_physical_plan


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    cases = [
        (
            "https://Shop.Example.COM/en/A?x#y",
            "shop.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("ftp://net/es/\n://x", "net", "/es/\n://x", "net/es/", "block"),
        ("http://É.example.net?/fr/", "É.example.net", "", None, "allow"),
        (
            "https://www.example.org/bad/?utm_source=x#top",
            "www.example.org",
            "/bad/",
            None,
            "block",
        ),
        (
            "http://example.org/" + "a/" * 200_000,
            "example.org",
            "/" + "a/" * 200_000,
            None,
            "allow",
        ),
        ("example.org/bad", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    blocklist = pages(
        spark,
        [
            "http://example.org/bad",
            "http://example.org/bad",
            "http://notexample.com/en/1",
            "",
            None,
        ],
    )
    result = jobs.url_verdicts(pages(spark, [case[0] for case in cases]), blocklist)
    assert [tuple(row[1:5]) for row in in_order(result, "page_id")] == [
        case[1:] for case in cases
    ]
    assert "Python" not in get_physical_plan(result)


def test_verdicts_match_urllib_brute_force(spark):
    rng = random.Random(1)

    def random_url() -> str:
        host = f"{rng.choice(['', 'www.', 'M.', 'a.www.', 'not'])}example.{rng.choice(['com', 'NET', 'org'])}"
        segments = rng.choices(
            ["en", "es", "fr", "%61", "a", "", ".", "..", "index.html"],
            k=rng.randrange(4),
        )
        query = "&".join(
            rng.choices(["b=2", "a=1", "utm_id=3", ""], k=rng.randrange(3))
        )
        return f"https://{'/'.join([host + rng.choice(['', '', ':443']), *segments])}?{query}{rng.choice(['', '#x'])}"

    def canonicalize(url: str) -> str:
        parts = urlsplit(url)
        path = (
            posixpath.normpath("/" + unquote(parts.path).lstrip("/"))
            .removesuffix("index.html")
            .rstrip("/")
        )
        query = "&".join(
            sorted(
                pair
                for pair in parts.query.split("&")
                if pair and not pair.startswith("utm_")
            )
        )
        return f"{parts.hostname.removeprefix('www.').removeprefix('m.')}{path}?{query}".rstrip(
            "?"
        )

    def get_expected_row(url: str) -> tuple:
        host = urlsplit(url).netloc.lower()
        path = urlsplit(url).path
        host_rules = [
            rule
            for rule in jobs.URL_RULES
            if host == rule.host or host.endswith(f".{rule.host}")
        ]
        matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
        if rule := max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        ):
            return host, path, rule.host + rule.path, rule.verdict, canonicalize(url)
        return (
            host,
            path,
            None,
            "block" if canonicalize(url) in blocked else "allow",
            canonicalize(url),
        )

    urls, blocklist = ([random_url() for _ in range(count)] for count in (3000, 200))
    blocked = set(map(canonicalize, blocklist))
    actual = in_order(
        jobs.url_verdicts(pages(spark, urls), pages(spark, blocklist)), "page_id"
    )
    assert [tuple(row[1:6]) for row in actual] == list(map(get_expected_row, urls))


def test_rule_order_breaks_length_ties(spark):
    rules = [Rule("block", "a.org", "/"), Rule("allow", "org", "/x/")]
    df = pages(spark, ["http://a.org/x/"])
    assert [
        evaluate_urls(df, df, ordering).first().verdict
        for ordering in (rules, rules[::-1])
    ] == ["block", "allow"]


def test_canonicalizes_urls(spark):
    cases = {
        "HTTPS://user@WWW.Example.org.:443//a//index.html?b=2&utm_x=1&a=1&#c": "example.org/a?a=1&b=2",
        "http://m.example.org:8080/A/#x?y": "example.org:8080/A",
        "http://m.org/?ref=x&referee=y": "m.org?referee=y",
        "http://example.org/../a/./b/c/../%2e%2E/.d/..e/": "example.org/a/.d/..e",
        "http://example.org/a/b/..": "example.org/a",
        "http://example.org/%62ad/caf%c3%A9+1%20100%": "example.org/bad/café+1 100%",
        "http://example.org/a%2fb%3F%23%2562": "example.org/a%2Fb%3F%23%2562",
        "http://example.org/caf%E9": "example.org/caf%E9",
        "file:///etc": None,
    }
    result = pages(spark, list(cases)).withColumn("url", canonical_url(col("url")))
    assert [row.url for row in in_order(result, "page_id")] == list(cases.values())


@pytest.mark.parametrize(
    ("filter_bytes", "false_hits"), [(1 << 20, range(60)), (64, range(17_000, 18_001))]
)
def test_exact_join_removes_bloom_filter_false_positives(
    filter_bytes, false_hits, crowded_spark
):
    df = crowded_spark.range(30_000).selectExpr(
        "id", "concat('http://example.org/', IF(id < 20000, id, 0)) AS url"
    )
    result = evaluate_urls(df, df.where("id < 2000"), max_filter_bytes=filter_bytes)
    errors_expr = "count_if((verdict = 'block') <> (id < 2000 OR id >= 20000))"
    total, errors, false_positives = result.selectExpr(
        "count(*)", errors_expr, "count_if(possible_hit AND NOT is_listed)"
    ).first()
    assert (total, errors) == (30_000, 0) and false_positives in false_hits


def test_handles_column_collisions_and_empty_inputs(spark):
    extra_cols = {
        name: lit("mine")
        for name in [
            "host",
            "is_listed",
            "verdict",
            "possible_hit",
            "words",
            "_digest0",
        ]
    }
    df = pages(spark, ["http://example.org/"]).withColumns(extra_cols)
    empty_df = pages(spark, [])
    actual = (
        evaluate_urls(df, empty_df)
        .select("host", "verdict", "words", "_digest0")
        .first()[:]
    )
    assert actual == ("example.org", "allow", "mine", "mine")
    assert evaluate_urls(df, df).first().verdict == "block"
    assert evaluate_urls(empty_df, df).collect() == []
