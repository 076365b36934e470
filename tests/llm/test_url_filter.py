"""Tests for rule-based URL filtering with a tree-model fallback for unmatched URLs."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from carelake.llm import queries
from carelake.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlModel,
    character_entropy,
    filter_urls,
)
from tests.llm.corpus import PAGES_SCHEMA, make_dataframe, generate_text, stored
from tests.support import assert_same_rows, records, rows


def reference_url_match(url: str | None) -> tuple[str, str, str | None]:
    host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = re.sub("[A-Z]", lambda match: match[0].lower(), host), slash + path
    labels = host.split(".")
    candidates = [".".join(labels[start:]) + path for start in range(len(labels))]
    matches = [
        rule
        for rule in queries.URL_RULES
        if any(c.startswith(rule) for c in candidates)
    ]
    return host, path, max(matches, key=len, default=None)


def made_up_url(number: int) -> tuple[str, str]:
    """Generate a labelled URL. Each spam URL has one anomaly, so no single feature detects all."""
    rng = random.Random(number)
    site, topic, title = generate_text(number, 3).split()
    tld = rng.choice(["com", "org", "net"])
    query = rng.choice(["", "?page=2"])
    match number % 6:
        case 0:
            tld = "top"
        case 1:
            site = f"{site[:3]}{rng.getrandbits(20)}"
        case 2:
            query = "?" + "&".join(f"{name}=x" for name in "abcde")
    return (
        f"https://{site}.example.{tld}/{topic}/{title}{query}",
        [BLOCK, ALLOW][number % 6 > 2],
    )


def test_verdict_uses_matching_rule_or_falls_back_to_model(spark, corpus):
    verdicts = queries.url_verdicts(spark, corpus).toArrow()
    expected = [
        (page_id, *reference_url_match(url))
        for page_id, url in stored(corpus, "pages", "page_id", "url")
    ]
    assert_same_rows(verdicts.select(["page_id", "host", "path", "rule"]), expected)
    for row in records(verdicts):
        assert 0 <= row["block_score"] <= 1
        predicted = BLOCK if row["block_score"] > 0.5 else ALLOW
        assert row["verdict"] == queries.URL_RULES.get(row["rule"], predicted)


def test_model_trained_on_bounded_sample_classifies_held_out_urls(spark):
    train_df = spark.createDataFrame(
        map(made_up_url, range(3000)), "url string, verdict string"
    )
    model = UrlModel.fit(train_df, max_urls=800, trees=6)
    held_out = {page_id: made_up_url(page_id) for page_id in range(3000, 3300)}
    pages = make_dataframe(
        spark, [(page_id, url) for page_id, (url, _) in held_out.items()], PAGES_SCHEMA
    )
    verdicts = rows(filter_urls(pages, {}, model).select("page_id", "verdict"))
    assert (
        sum(verdict == held_out[page_id][1] for page_id, verdict in verdicts)
        >= 0.97 * 300
    )
    assert model.suffixes.agg(F.sum("n.urls")).first()[0] <= 3 * 800


def test_single_class_training_data_yields_constant_model(spark):
    examples = [
        ("https://example.com/", BLOCK),
        (None, ALLOW),
        ("https://example.net/", None),
    ]
    model = UrlModel.fit(spark.createDataFrame(examples, "url string, verdict string"))
    pages = make_dataframe(
        spark, [(1, None), (2, "https://example.org/")], PAGES_SCHEMA
    )
    verdicts = filter_urls(pages, {"org/": ALLOW}, model).select(
        "page_id", "verdict", "block_score"
    )
    assert rows(verdicts) == [(1, BLOCK, 1.0), (2, ALLOW, 1.0)]


def test_entropy_is_in_bits_per_character(spark):
    cases = {"": 0, "aaaa": 0, "abab": 1, "añ😀d": 2, "aabc": 1.5}
    actual = (
        spark.range(1).select(*[character_entropy(lit(text)) for text in cases]).first()
    )
    assert list(actual) == pytest.approx(list(cases.values()))
