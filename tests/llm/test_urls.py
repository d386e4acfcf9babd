"""Tests for URL rule matching, features against a Python reference, and boosted trees on unseen URLs."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import boosting, urls
from skyledger.llm.calibration import sigmoid
from skyledger.llm.queries import URL_RULES
from tests.llm.texts import evaluate_on_texts, collect_by_id, words


def pages(spark, page_urls):
    table = pa.table(
        {
            "page_id": pa.array(range(len(page_urls)), pa.int64()),
            "url": pa.array(page_urls, pa.string()),
        }
    )
    return spark.createDataFrame(table).withColumns(
        {name: F.lit(1) for name in ("host", "verdict", "entropy")}
    )


def make_synthetic_url(seed):
    """Generate a synthetic URL. Odd seeds produce URLs that look machine-generated."""
    rng, (domain, *path) = random.Random(seed), words(seed, 1 + seed % 3)
    if seed % 2 == 0:
        tld = rng.choice(["example", "test"])
        query = rng.choice(["", "?p=2"])
        return f"https://{domain}.{tld}/{'/'.join(path)}{query}"
    suspicious_prefixes = [
        f"{rng.getrandbits(40)}.test/",
        f"{domain}.invalid/",
        f"{domain}.example/go?a=1&b=2&c=3&d=",
    ]
    return f"https://{rng.choice(suspicious_prefixes)}{'/'.join(path)}"


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://WWW.Example.COM/en/A?x#y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
        ),
        "http://a.b.example.com/en/": ("a.b.example.com", "/en/", "example.com/en/"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://example.com?to=http://x.net/es/": ("example.com", "", None),
        "://É.net/fr/\n#/": ("É.net", "/fr/\n", "net/fr/"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None),
        "http://com/" + "z" * 200_000: ("com", "/" + "z" * 200_000, "com/"),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    rows_by_id = collect_by_id(
        urls.classify_urls(pages(spark, [*cases] * 2), URL_RULES, trees=1, depth=1),
        "page_id",
    )
    rows = [rows_by_id[page_id] for page_id in range(2 * len(cases))]
    assert [(row["host"], row["path"], row["rule"]) for row in rows] == [
        *cases.values()
    ] * 2
    assert [row["verdict"] for row in rows[:4]] == ["allow", "block", "allow", "allow"]
    assert all(
        row["verdict"] in ("allow", "block") and 0 < row["block_score"] < 1
        for row in rows
    )


def test_entropy_matches_python_reference(spark):
    texts = ["", "aaaa", "http://a.test/é\n\n\U0001f600?x=1"]
    expected = [
        -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())
        for text in texts
    ]
    assert evaluate_on_texts(
        spark, urls.entropy(F.col("text")), texts
    ) == pytest.approx(expected)


def test_classifies_unseen_urls_without_python_udfs(spark, capsys):
    expected_verdict = F.when(F.col("page_id") % 2 == 1, "block").otherwise("allow")
    train_df = pages(
        spark, [make_synthetic_url(seed) for seed in range(600)]
    ).withColumn("verdict", expected_verdict)
    test_df = pages(spark, [make_synthetic_url(seed) for seed in range(1000, 1200)])
    result_df = urls.classify_urls(
        test_df, labelled=train_df, max_examples=400, trees=2
    )
    assert result_df.where(F.col("verdict") == expected_verdict).count() >= 195
    result_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_fit_dataframe_matches_fit_arrays(spark):
    features = np.random.RandomState(2).randint(5, size=(800, 3)).astype(float)
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 0)
    train_df = spark.createDataFrame(
        pa.table([np.arange(800), *features.T, labels], ["doc_id", *"abc", "label"])
    )
    trees = boosting.fit_dataframe(
        train_df, "abc", F.col("label"), tree_count=2, depth=2
    )
    assert trees == boosting.fit_arrays(features, labels, tree_count=2, depth=2)
    rows_by_id = collect_by_id(
        train_df.withColumn("p", boosting.probability(trees, "abc"))
    )
    assert [rows_by_id[doc_id]["p"] for doc_id in range(800)] == pytest.approx(
        sigmoid(boosting.margin(trees, features))
    )
    assert all((row["p"] > 0.5) == row["label"] for row in rows_by_id.values())


def test_allows_all_urls_without_training_examples(spark):
    assert urls.classify_urls(pages(spark, ["http://a.test/"])).select(
        "verdict", "block_score"
    ).collect() == [("allow", 0.5)]
    assert urls.classify_urls(pages(spark, []), URL_RULES).isEmpty()
