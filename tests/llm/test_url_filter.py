"""Tests for URL rules and the tree model on held-out URLs. All URLs and labels are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from patronage.llm import queries, url_filter
from tests.llm.support import collect_by_id, get_executed_plan

LABELLED_URLS_SCHEMA = "url string, verdict string"
CASES = [
    (
        "https://WWW.Example.COM/en/A?x=/y",
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://m.example.com/en/#/z",
        "m.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    ("ftp://net/fr/a\nb", "net", "/fr/a\nb", "net/fr/", "block"),
    ("a://É.net/es/b://c.com/", "É.net", "/es/b://c.com/", "net/es/", "block"),
    ("http://a.net/es", "a.net", "/es", None, None),
    ("http://a.com?/", "a.com", "", None, None),
    ("http://a.com:80/", "a.com:80", "/", None, None),
    ("a.com/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def generate_labelled_urls(count):
    rng = random.Random(0)
    for _ in range(count):
        name = "".join(rng.choices("abcdefghij", k=rng.randint(5, 9)))
        yield rng.choice(
            [
                (f"http://{name}.example/news/{name}.html", "allow"),
                (f"http://{name}.example/{name}?page={rng.randrange(9)}", "allow"),
                (f"http://{name}.invalid/news/{name}.html", "block"),
                (
                    f"http://{name}.example/c?a={rng.getrandbits(60)}&b=1&c=2&d=3",
                    "block",
                ),
            ]
        )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *list(generate_labelled_urls(900))[:600],
        (None, "allow"),
        ("http://a.example/", None),
    ]
    return url_filter.fit_url_model(
        spark.createDataFrame(rows, LABELLED_URLS_SCHEMA), 300, trees=4
    )


def test_applies_longest_matching_rule(spark):
    urls = spark.createDataFrame([case[:1] for case in CASES], "url string")
    assert (
        list(map(tuple, url_filter.apply_rules(urls, queries.URL_RULES).collect()))
        == CASES
    )


def test_rule_length_ties_prefer_longer_host(spark):
    urls = spark.createDataFrame([("http://a.b/c/",)], "url string")
    assert (
        url_filter.apply_rules(urls, {"b/c/": "block", "a.b/": "allow"}).first().rule
        == "a.b/"
    )
    assert url_filter.apply_rules(urls, {}).first().rule is None


def test_lexical_features(spark):
    url = "http://a-1.example/x/22/?p=1&q=&r#f=9"
    urls = spark.createDataFrame([(url,), (None,)], "url string")
    features, null_url_features = urls.select(
        *url_filter.lexical_features().values()
    ).collect()
    entropy = -sum(
        n / len(url) * math.log2(n / len(url)) for n in Counter(url).values()
    )
    assert list(features) == pytest.approx([37, 11, 6, 2, 2, 1, 5 / 37, entropy, 3, 1])
    assert not any(null_url_features)


def test_model_learns_lexical_and_suffix_features(spark, model):
    held_out = spark.createDataFrame(
        list(generate_labelled_urls(900))[600:], LABELLED_URLS_SCHEMA
    )
    scored = url_filter.score_urls(held_out, model)
    correct = [
        (row.block_probability > 0.5) == (row.verdict == "block")
        for row in scored.collect()
    ]
    assert (
        len(correct) == 300
        and sum(correct) >= 297
        and "Python" not in get_executed_plan(scored)
    )


def test_rules_override_model_and_edge_case_rows_are_preserved(spark, model):
    urls = [
        "http://a.invalid/news/a.html",
        "http://b.invalid/news/b.html",
        None,
        None,
        "é" * 200_000,
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    conflicting_cols = (
        "features",
        "prediction",
        "probability",
        "domain_key",
        "verdict",
        "host",
    )
    pages = pages.withColumns({name: F.lit("x") for name in conflicting_cols})
    rows = collect_by_id(
        url_filter.classify_urls(pages, {"a.invalid/": "allow"}, model), "page_id"
    )
    assert [rows[page_id]["verdict"] for page_id in (0, 1)] == [
        "allow",
        "block",
    ] and len(rows) == 5
    assert all(row["verdict"] in ("allow", "block") for row in rows.values())
    assert all(
        row[name] == "x" for row in rows.values() for name in conflicting_cols[:4]
    )


@pytest.mark.parametrize(
    "labels, verdict", [([], "allow"), ([("http://a.example/", "block")], "block")]
)
def test_handles_empty_or_single_class_training_data(spark, labels, verdict):
    model = url_filter.fit_url_model(
        spark.createDataFrame(labels, LABELLED_URLS_SCHEMA)
    )
    urls = spark.createDataFrame([("http://b.example/",)], "url string")
    assert url_filter.classify_urls(urls, {}, model).first().verdict == verdict
    assert url_filter.classify_urls(urls.limit(0), {}, model).collect() == []


def test_url_verdicts_classifies_every_page(spark, small):
    rows = collect_by_id(queries.url_verdicts(spark, small), "page_id").values()
    assert len(rows) == queries.read_corpus_table(spark, small, "pages").count()
    for row in rows:
        model_verdict = "block" if row["block_probability"] > 0.5 else "allow"
        assert row["verdict"] == queries.URL_RULES.get(row["rule"], model_verdict)
