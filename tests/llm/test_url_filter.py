"""URL filter tests. All URLs and rules are synthetic."""

import random
import re

import pytest

from procure_spark.llm import jobs
from procure_spark.llm.url_filter import RuleIndex, classify_urls
from procure_spark.session import create_local_dataframe
from tests.llm.samples import get_query_plan, run_on_sample, sample_rows, table
from tests.support import assert_same_rows


def reference_url_decision(url, rules):
    without_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", without_scheme)[0]
    path = re.split("[?#]", without_scheme[len(host) :])[0]
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def build_rule_index(spark, rules, **options):
    rules_df = create_local_dataframe(
        spark, rules, "host string, path string, verdict string"
    )
    return RuleIndex.build(rules_df, **options)


def pages(spark, rows):
    return table(spark, rows, "page_id bigint, url string")


def test_sample_verdicts_match_reference(spark):
    rows = sample_rows("pages")
    expected = [
        (row["page_id"], *reference_url_decision(row["url"], jobs.URL_RULES))
        for row in rows
    ]
    assert_same_rows(run_on_sample(spark, jobs.url_verdicts), expected)


def test_edge_case_urls(spark, capsys):
    long_host = "a." * 100_000 + "net"
    cases = [
        (None, "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        (
            "://É.Example.COM/en/\n#x",
            "É.example.com",
            "/en/\n",
            "example.com/en/",
            "block",
        ),
        (
            "x://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        ("http://a.org/?to=http://a.net/es/", "a.org", "/", None, "allow"),
        (f"http://{long_host}/fr/", long_host, "/fr/", "net/fr/", "block"),
    ] * 2
    urls_df = pages(spark, [(None, case[0]) for case in cases])
    classified_df = classify_urls(urls_df, build_rule_index(spark, jobs.URL_RULES))
    assert "Exchange" not in get_query_plan(classified_df, capsys)
    expected = [(None, *case[1:]) for case in cases]
    assert classified_df.collect() == expected
    joined_df = classify_urls(
        urls_df, build_rule_index(spark, jobs.URL_RULES, max_index_bytes=0)
    )
    assert_same_rows(joined_df.collect(), expected)


def generate_rules_and_urls():
    rng = random.Random(2)

    def random_name(parts, separator, max_parts):
        return separator.join(rng.choices(parts, k=rng.randint(1, max_parts)))

    rules = [
        (
            random_name("abcdé", ".", 3),
            "/" + random_name("xyü", "/", 3),
            rng.choice(["allow", "block"]),
        )
        for _ in range(300)
    ]
    urls = [
        f"https://{random_name('abcdéf', '.', 4)}/{random_name('xyüz', '/', 4)}"
        for _ in range(500)
    ]
    return rules, urls


@pytest.mark.parametrize("digest_bits", [64, 3])
def test_sharded_index_with_and_without_hash_collisions(spark, digest_bits):
    rules, urls = generate_rules_and_urls()
    index = build_rule_index(spark, rules, shard_bytes=3_000, digest_bits=digest_bits)
    assert len(index.shards) > 1
    expected = [
        (page_id, *reference_url_decision(url, rules))
        for page_id, url in enumerate(urls)
    ]
    assert classify_urls(pages(spark, enumerate(urls)), index).collect() == expected


def test_rules_too_large_to_broadcast_give_same_verdicts(
    spark, either_plan, unmerged_shuffles
):
    rules, urls = generate_rules_and_urls()
    urls += urls[:1] * 250
    index = build_rule_index(spark, rules, max_index_bytes=3_000)
    assert index.shards is None
    expected = [
        (page_id, *reference_url_decision(url, rules))
        for page_id, url in enumerate(urls)
    ]
    assert_same_rows(
        classify_urls(pages(spark, enumerate(urls)), index).collect(), expected
    )


def test_edge_case_rules_and_empty_tables(spark):
    rules = [("A.org", None, "allow"), (None, "/", "allow"), ("b.org", "/", None)]
    urls_df = pages(spark, [(1, "http://a.org"), (2, "http://b.org/")])
    index = build_rule_index(spark, rules)
    assert [row[3:] for row in classify_urls(urls_df, index, "block").collect()] == [
        ("a.org", "allow"),
        (None, "block"),
    ]
    assert [
        row.rule
        for row in classify_urls(urls_df, build_rule_index(spark, [])).collect()
    ] == [None, None]
    assert classify_urls(pages(spark, []), index).collect() == []
