from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import lit

from loadwright.llm.queries import URL_RULES
from loadwright.llm.urls import (
    fit_url_model,
    classify_urls,
    label_by_terms,
    lexical_features,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import multiset, make_df, collect_rows

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def generate_urls(rng: Random, count: int):
    """Yield synthetic (url, blocked) pairs; hosts with random digits or a .bad TLD are blocked."""
    for _ in range(count):
        name = "".join(rng.choices("aeinrst", k=rng.randint(4, 9)))
        kind = rng.randrange(4)
        name += str(rng.getrandbits(30)) if kind == 0 else ""
        tld = "bad" if kind == 1 else rng.choice(["com", "org"])
        yield f"https://{name}.{tld}/{rng.randrange(999)}", kind < 2


def test_parses_host_and_path_and_applies_rules(spark):
    expected = [
        (
            "HTTP://WWW.Example.NET/en/1?x",
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/#/en/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("x://net/a://org/fr/\n", "net", "/a://org/fr/\n", "net/", "block"),
        ("http://É.org/fr/", "É.org", "/fr/", "org/fr/", "allow"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        *((url, "", "", None, "allow") for url in ("example.net/", "", None, None)),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, "url string", *(row[:1] for row in expected))
    )
    classified_df = classify_urls(
        pages_df, fit_url_model(make_df(spark, LABELLED_URL_SCHEMA)), URL_RULES
    )
    assert collect_rows(classified_df, "url host path rule verdict") == multiset(
        *expected
    )


def test_lexical_features(spark):
    features_df = spark.range(1).withColumns(
        lexical_features(lit("x://a-a1.a-1/b/c.html?p=1&q#&"))
    )
    row = features_df.first()
    assert (row.length, row.host_depth, row.path_depth, row.parameters) == (29, 1, 2, 2)
    assert (row.host_digit_ratio, row.extension_length) == (0.25, 4)
    assert row.host_entropy == pytest.approx(1.9056, abs=1e-4)


def test_model_classifies_held_out_and_edge_case_urls(spark):
    model = fit_url_model(
        make_df(spark, LABELLED_URL_SCHEMA, *generate_urls(Random(0), 400)),
        300,
        trees=4,
    )
    held_out_df = make_df(spark, LABELLED_URL_SCHEMA, *generate_urls(Random(1), 200))
    confusion_matrix = collect_rows(
        classify_urls(held_out_df, model, {}), "blocked verdict"
    )
    assert confusion_matrix[True, "block"] + confusion_matrix[False, "allow"] >= 195

    edge_case_df = make_df(
        spark, "url string", (None,), ("",), ("://",), ("http://" + "a" * 100_000,)
    )
    classified_rows = classify_urls(
        with_conflicting_columns(edge_case_df), model, URL_RULES
    ).collect()
    assert [
        row.features for row in classified_rows if 0 <= row.block_probability <= 1
    ] == ["mine"] * 4
    assert classify_urls(edge_case_df.limit(0), model, URL_RULES).collect() == []


def test_label_by_terms_matches_whole_words_in_host(spark):
    urls_df = make_df(
        spark, "url string", ("x://free-ads.example/",), ("x://roads.example/ads",)
    )
    assert [row.blocked for row in label_by_terms(urls_df, ["ads"]).collect()] == [
        True,
        False,
    ]
