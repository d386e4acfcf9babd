"""Tests for the transformations and batch helpers shared by all corpus operators."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import corpus
from skyledger.llm.batches import WordSpans, iter_chunks
from tests.llm.texts import documents


def test_deduplicate_by_id_drops_null_ids_and_keeps_min_text(spark):
    docs = documents(
        spark, [(1, "b"), (1, "a", "xx"), (1, "a", "xx"), (None, "c"), (2, None)]
    )
    deduplicated_df = corpus.deduplicate_by_id(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(deduplicated_df.select("doc_id", "text", "lang").collect()) == [
        (1, "a", "xx"),
        (2, None, None),
    ]


def test_sample_respects_size_limit_and_is_independent_of_partitioning(spark):
    first, second = (
        sorted(
            corpus.sample(spark.range(0, 5000, 1, num_partitions), "id", 100).collect()
        )
        for num_partitions in (1, 7)
    )
    assert len(first) == 100 and first == second


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("ab é.\x00", max_size=60) | st.text(), max_size=8),
    st.integers(1, 200),
)
def test_tokenization_matches_regex_and_hashes_uniquely_identify_words(
    texts, chunk_limit
):
    tokens, counts, hashes = [], [], []
    for _, chunk in iter_chunks(pa.array(texts, pa.string()), chunk_limit):
        spans = WordSpans.of(chunk)
        tokens += [word.decode() for word in spans.spelled().to_pylist()]
        counts += spans.counts.tolist()
        hashes += spans.hashed().tolist()
    expected = [re.findall("[0-9A-Za-z\x80-\U0010ffff]+", text or "") for text in texts]
    assert (tokens, counts) == (sum(expected, []), list(map(len, expected)))
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))
