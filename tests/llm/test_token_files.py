"""Round-trip tests for grammar compression and token files, using the tokenizer as the reference."""

import os
import random
from collections import Counter
from itertools import pairwise
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from skyledger.llm import token_files
from skyledger.llm.grammar import MIN_PAIR_COUNT, compress
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, documents, make_prose

PHRASES = st.lists(
    st.tuples(st.lists(st.integers(0, 4), max_size=6), st.integers(1, 40)), max_size=12
)


def tokenizer_path(filename="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@settings(deadline=None)
@given(PHRASES, st.integers(0, 300), st.integers(0, 300))
def test_grammar_round_trips_ids_and_extracts_any_range(phrases, start, stop):
    ids = [token_id for phrase, repeats in phrases for token_id in phrase * repeats]
    grammar = compress(np.array(ids, np.uint32))
    assert grammar.decode().tolist() == ids
    assert grammar.extract(start, stop).tolist() == ids[start:stop]
    assert (
        grammar.rules.max(axis=1) < grammar.first_rule + np.arange(len(grammar.rules))
    ).all()


def test_compresses_repeated_passages_into_nested_rules():
    passage = random.Random(1).choices(range(70_000), k=500)
    grammar = compress(np.array(passage * 100 + [7] * 10_000))
    assert (
        len(grammar.sequence) + 2 * len(grammar.rules) < 1500
        and grammar.lengths.max() >= 500
    )
    assert grammar.extract(49_990, 50_002).tolist() == passage[-10:] + [7, 7]


@settings(deadline=None, max_examples=25)
@given(PHRASES)
def test_replaces_all_frequent_pairs_in_mostly_unique_input(phrases):
    passage = list(range(100, 400))
    unique_ids = list(range(1000, 101_000))
    ids = (
        passage * 6
        + unique_ids
        + [token_id for phrase, repeats in phrases for token_id in phrase * repeats]
    )
    grammar = compress(np.array(ids))
    assert max(Counter(pairwise(grammar.sequence.tolist())).values()) < MIN_PAIR_COUNT
    assert grammar.decode().tolist() == ids


@pytest.mark.parametrize(
    ("name", "by_word", "end_id"),
    [("word_bpe_49k.json", True, 2), ("byte_bpe_50k.json", False, 70_000)],
)
def test_token_files_store_tokenizer_ids_in_order(
    spark, tmp_path, monkeypatch, name, by_word, end_id
):
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 50)
    tokenizer_edge_cases = [
        "It's  <|endoftext|>x ΟΔΟΣ a b ́c 12.5\x1fd\x0be",
        make_prose(0, 40_000),
        "y" * 5000,
    ]
    texts = dict(
        zip(
            range(900, -900, -13),
            EDGE_CASE_TEXTS
            + tokenizer_edge_cases
            + [make_prose(seed % 50, 200) for seed in range(80)],
        )
    )
    docs = documents(spark, [*texts.items(), (900, None), (None, "no id")])
    token_files.write_tokens(
        docs, str(tmp_path), tokenizer_path(name), end_id, by_word, shard_bytes=4000
    )

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected_ids = []
    rows_by_id = collect_by_id(token_files.read_tokens(spark, str(tmp_path)))
    for doc_id, text in sorted(texts.items()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        row = rows_by_id.pop(doc_id)
        assert (
            row["start"],
            row["n_tokens"],
            np.frombuffer(row["ids"], "<u4").tolist(),
        ) == (len(expected_ids), len(ids), ids)
        expected_ids += ids
    assert not rows_by_id
    chunks = sorted(token_files.read_range(spark, str(tmp_path), 777, 9000).collect())
    assert len(chunks) > 1 and chunks[0].start == 777
    assert (
        np.frombuffer(b"".join(chunk.ids for chunk in chunks), "<u4").tolist()
        == expected_ids[777:9000]
    )


def encode_by_word(encoder, texts):
    ids, counts = encoder(pa.array(texts))
    return [token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])]


def test_plain_words_skip_normalization_and_pre_tokenization():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    encoder = token_files._WordEncoder(tokenizer)
    encoder.tokenizer = Mock(wraps=tokenizer)
    text = f"Été, {make_prose(0, 500)}. It's 12 Straße"
    assert encode_by_word(encoder, [text]) == [
        tokenizer.encode(text, add_special_tokens=False).ids
    ]
    assert [call.args[0] for call in encoder.tokenizer.encode.call_args_list] == [
        ("It's", "12")
    ]


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: None,
        lambda tokenizer: tokenizer.add_tokens(["ka"]),
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFD()),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()
        ),
    ],
    ids=["unchanged", "added token", "other normalizer", "other cuts"],
)
def test_word_encoder_matches_full_tokenizer_across_code_points(change):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    change(tokenizer)
    texts = [
        "{0} {0}{0}, Ka{0}. {0}lo e{0}a {0}.,".format(chr(code_point))
        for code_point in range(0x500)
    ]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_by_word(token_files._WordEncoder(tokenizer), texts) == expected


def test_empty_input_writes_empty_output_that_is_not_overwritten(spark, tmp_path):
    token_files.write_tokens(documents(spark, []), str(tmp_path), tokenizer_path(), 2)
    assert token_files.read_tokens(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write_tokens(
            documents(spark, ["a"]), str(tmp_path), tokenizer_path(), 2
        )
