"""Tests for suffix arrays and benchmark matching against brute-force reference implementations."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.decontamination import decontaminate, find_matches
from skyledger.llm.suffix_array import SuffixArray
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, documents, make_prose


def benchmark(spark, items):
    columns = [
        pa.array([item[index] for item in items], dtype)
        for index, dtype in enumerate(("int64", "string"))
    ]
    return spark.createDataFrame(pa.table(columns, ["item_id", "text"]))


def tokenize_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_matches(text, items):
    doc_words, matches = tokenize_words(text), set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in items
    ):
        for doc_start, word in enumerate(doc_words):
            for item_start in (
                index for index, item_word in enumerate(item_words) if item_word == word
            ):
                length = 0
                while (
                    doc_start + length < len(doc_words)
                    and doc_words[doc_start + length]
                    in item_words[item_start + length : item_start + length + 1]
                ):
                    length += 1
                if length >= min(10, len(item_words)) and not (
                    doc_start
                    and item_start
                    and doc_words[doc_start - 1] == item_words[item_start - 1]
                ):
                    matches.add(
                        (doc_start, length, item_id and str(item_id), item_start)
                    )
    return sorted(matches, key=lambda match: (*match[:2], match[2] or "", match[3]))


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=80))
def test_suffix_array_is_sorted_lexicographically(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert SuffixArray(np.array(symbols, np.int32)).order.tolist() == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 500, "block_bytes": 400}])
def test_find_matches_agrees_with_brute_force_search(spark, sizes):
    rng, quote = random.Random(3), make_prose(1, 30)
    quote_words = quote.split()
    random_texts = [" ".join(rng.choices("ab", k=60)) for _ in range(25)]
    items = [
        (2, quote),
        (2, quote),
        (10, " ".join(quote_words[12:])),
        (3, "Été x"),
        (4, None),
        (5, "..."),
        (None, "nul"),
    ]
    items += [(6, "la " * 14), (7, random_texts[0]), (7, random_texts[1])]
    texts = [
        quote.upper().replace(" ", ",\n"),
        " ".join(quote_words[:9]),
        " ".join(quote_words[9:19]),
        "été x",
        "Été X",
    ]
    texts += [
        "la " * 40,
        f"{make_prose(2, 20_000)} {quote} and {quote}",
        quote,
        quote,
        *random_texts,
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, [*texts, (0, texts[0]), (None, quote)])
    results_by_id = collect_by_id(find_matches(docs, benchmark(spark, items), **sizes))

    assert sorted(results_by_id) == list(range(len(texts)))
    for doc_id, text in enumerate(texts):
        row, expected = results_by_id[doc_id], reference_matches(text, items)
        assert [tuple(match.values()) for match in row["matches"]] == expected
        assert row["n_words"] == len(tokenize_words(text))
        assert row["n_hit"] == len(
            {
                start + offset
                for start, length, *_ in expected
                for offset in range(length)
            }
        )
        assert row["longest_match"] == max((match[1] for match in expected), default=0)
        assert row["item_ids"] == sorted({match[2] for match in expected} - {None})
    assert [results_by_id[doc_id]["contaminated"] for doc_id in range(5)] == [
        True,
        False,
        True,
        False,
        True,
    ]

    clean_ids = [
        doc_id
        for doc_id, text in enumerate(texts)
        if not reference_matches(text, items)
    ]
    assert (
        sorted(collect_by_id(decontaminate(docs, benchmark(spark, items), **sizes)))
        == clean_ids
    )


def test_decontaminate_does_not_shuffle_documents(spark):
    docs = spark.range(0, 640, 1, 64).selectExpr(
        "id as doc_id", "concat('answer ', id % 10) as text"
    )
    clean_df = decontaminate(docs, benchmark(spark, [(1, "Answer 7")]))
    assert "Exchange" not in clean_df._jdf.queryExecution().executedPlan().toString()
    assert sorted(collect_by_id(clean_df)) == [
        doc_id for doc_id in range(640) if doc_id % 10 != 7
    ]


def test_removes_contaminated_documents_and_handles_empty_inputs(spark):
    docs = documents(spark, ["well, an answer", "no reply", None])
    items = benchmark(spark, [(1, "An answer")])
    assert collect_by_id(decontaminate(docs, items)) == collect_by_id(
        docs.filter("doc_id > 0")
    )
    assert (
        find_matches(docs, benchmark(spark, [])).filter("not contaminated").count() == 3
    )
    assert find_matches(documents(spark, []), items).isEmpty()
