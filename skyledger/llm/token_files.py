"""Token files: a corpus stored as a single grammar-compressed stream of token ids, with random access.

A token directory contains two Parquet tables:

- `shards`: one row per contiguous range of whole documents, with their ids, token counts and the Re-Pair
  grammar of their tokens (rules, expansion lengths and compressed sequence, as little-endian integers).
- `index`: one row per non-empty partition, with the offset of its first token in the stream.
  It is written last, so a directory without it is incomplete.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm import corpus
from skyledger.llm.batches import iter_chunks, sizes_to_offsets, pack, concat_ranges
from skyledger.llm.grammar import Grammar, compress
from skyledger.llm.plain_words import PlainWordTokenizer

SHARD_BYTES = 2 << 20
TASK_BYTES = 128 << 20
# Capacity of each task's word cache. On overflow, it is trimmed to the most frequently used half.
KNOWN_WORDS = 600_000
_WORDS_PER_CALL = 256
# Each lookup scans the entire word cache, so amortize it over this many shards.
_SHARDS_PER_CALL = 3

_SHARDS = (
    "part int, offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "first_rule long, symbol_bytes int, rules binary, lengths binary, sequence binary"
)
_DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"
_INDEX = "part int, part_start long"


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_token_id: int,
    by_word: bool = False,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each text in full, append `eos_token_id`, and write the ids in ascending `doc_id` order.

    `path` must not already contain token files. `tokenizer_path` is a JSON file for the tokenizers library;
    it does not need to exist on the executors. Set `by_word` if the tokenizer discards whitespace: each
    distinct word is then encoded once and cached, which produces the same ids several times faster.

    Null or empty text is encoded as just `eos_token_id`. A text longer than `shard_bytes` gets its own shard.
    Rows with a null id are dropped and the rest are deduplicated by id. Empty input produces
    files with no shards.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    texts_df = corpus.select_texts(docs)
    cores = spark.sparkContext.defaultParallelism
    partition_count = cores * -(-corpus.shard_count(texts_df, TASK_BYTES) // cores)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = (_WordEncoder if by_word else _TextEncoder)(
            Tokenizer.from_str(tokenizer_json)
        )
        offset = 0
        for batch in batches:
            for doc_ids, token_ids, counts in _iter_encoded_shards(
                batch, encoder, shard_bytes
            ):
                token_ids = np.insert(token_ids, np.cumsum(counts), eos_token_id)
                position_cols = {
                    "part": batch["part"][:1],
                    "offset": [offset],
                    "n_tokens": [len(token_ids)],
                }
                doc_cols = {"doc_ids": [doc_ids], "doc_tokens": [counts + 1]}
                yield pa.record_batch(
                    position_cols | doc_cols | _serialize_grammar(compress(token_ids))
                )
                offset += len(token_ids)

    sorted_df = texts_df.repartitionByRange(
        partition_count, "doc_id"
    ).sortWithinPartitions("doc_id")
    shards_df = sorted_df.withColumn("part", F.spark_partition_id()).mapInArrow(
        encode_partition, _SHARDS
    )
    # These rows are large, and by default Parquet buffers 100 rows before checking their size.
    write_options = {
        "parquet.page.size.row.check.min": 1,
        "parquet.page.size.row.check.max": 1,
    }
    write_options |= {"parquet.block.size": 8 << 20, "parquet.enable.dictionary": False}
    shards_df.write.options(**write_options).parquet(
        f"{path}/shards", compression="zstd"
    )

    sizes = _read_shards(spark, path).groupBy("part").sum("n_tokens").collect()
    sizes = dict(sorted(sizes))
    starts = list(accumulate(sizes.values(), initial=0))[:-1]
    index = pa.table(
        {
            "part": pa.array(sizes.keys(), pa.int32()),
            "part_start": pa.array(starts, pa.int64()),
        }
    )
    spark.createDataFrame(index).coalesce(1).write.parquet(f"{path}/index")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the stream, `n_tokens` and `ids` (little-endian uint32)."""

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _deserialize_grammars(batches):
            counts = np.array(shard["doc_tokens"])
            position_cols = {
                "doc_id": shard["doc_ids"],
                "start": shard["start"] + sizes_to_offsets(counts)[:-1],
            }
            yield pa.record_batch(
                position_cols
                | {"n_tokens": counts, "ids": pack(grammar.decode(), counts)}
            )

    return _read_shards_with_offsets(spark, path).mapInArrow(decode_shards, _DOCUMENTS)


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the tokens in `[start, stop)`, returning one row of `start` and `ids` per overlapping shard.

    Only grammar rules that overlap the range are expanded.
    """

    def extract_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _deserialize_grammars(batches):
            token_ids = grammar.extract(start - shard["start"], stop - shard["start"])
            yield pa.record_batch(
                {"start": [max(start, shard["start"])], "ids": [token_ids.tobytes()]}
            )

    overlaps = F.greatest("start", F.lit(start)) < F.least(
        F.col("start") + F.col("n_tokens"), F.lit(stop)
    )
    return (
        _read_shards_with_offsets(spark, path)
        .filter(overlaps)
        .mapInArrow(extract_range, "start long, ids binary")
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARDS).parquet(f"{path}/shards")


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read the shards with their global `start` offsets. Spark picks the join strategy from the index size."""
    index_df = spark.read.schema(_INDEX).parquet(f"{path}/index")
    return (
        _read_shards(spark, path)
        .join(index_df, "part")
        .withColumn("start", F.col("part_start") + F.col("offset"))
    )


def _iter_encoded_shards(
    batch: pa.RecordBatch, encoder: _TextEncoder, shard_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the document ids, token ids and per-document token counts for each shard in the batch."""
    for rows, texts in iter_chunks(batch["text"], _SHARDS_PER_CALL * shard_bytes):
        token_ids, counts = encoder(texts)
        doc_ids = batch["doc_id"][rows].to_numpy()
        starts = sizes_to_offsets(counts)
        for shard, _ in iter_chunks(texts, shard_bytes):
            yield doc_ids[shard], token_ids[
                starts[shard.start] : starts[shard.stop]
            ], counts[shard]


def _serialize_grammar(grammar: Grammar) -> dict:
    """Serialize a grammar to one row, using two bytes per symbol if all symbols fit and four otherwise."""
    symbol_bytes = 2 if grammar.first_rule + len(grammar.rules) <= 1 << 16 else 4
    return {
        "first_rule": [grammar.first_rule],
        "symbol_bytes": pa.array([symbol_bytes], pa.int32()),
        "rules": [grammar.rules.astype(f"<u{symbol_bytes}").tobytes()],
        "lengths": [grammar.lengths.astype("<u4").tobytes()],
        "sequence": [grammar.sequence.astype(f"<u{symbol_bytes}").tobytes()],
    }


def _deserialize_grammars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row in range(batch.num_rows):
            (shard,) = batch.slice(row, 1).to_pylist()
            symbol_dtype = f"<u{shard['symbol_bytes']}"
            rules, sequence = (
                np.frombuffer(shard[name], symbol_dtype)
                for name in ("rules", "sequence")
            )
            lengths = np.frombuffer(shard["lengths"], "<u4")
            yield shard, Grammar(
                shard["first_rule"], rules.reshape(-1, 2), lengths, sequence
            )


class _TextEncoder:
    """Encodes texts into flattened token ids and a token count per text."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self.tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        token_ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate(token_ids), np.array([len(ids) for ids in token_ids])


class _WordEncoder(_TextEncoder):
    """A caching encoder for tokenizers that discard whitespace. Only uncached words are tokenized."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        self.words = pa.array([], pa.string())
        self.ids = np.empty(0, np.uint32)
        self.sizes = np.empty(0, np.int64)
        self.uses = np.empty(0, np.int64)
        self.plain = PlainWordTokenizer(tokenizer)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.flatten().dictionary_encode()
        cache_indices = self._look_up(dict_encoded.dictionary).take(
            dict_encoded.indices.to_numpy()
        )
        sizes = self.sizes.take(cache_indices)
        token_ids = self.ids.take(
            concat_ranges(sizes_to_offsets(self.sizes).take(cache_indices), sizes)
        )
        return token_ids, np.diff(
            sizes_to_offsets(sizes)[word_lists.offsets.to_numpy()]
        )

    def _look_up(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any missing words first."""
        if len(self.words) > KNOWN_WORDS:
            retained = np.argpartition(-self.uses, KNOWN_WORDS // 2)[: KNOWN_WORDS // 2]
            self.ids = self.ids.take(
                concat_ranges(
                    sizes_to_offsets(self.sizes)[retained], self.sizes[retained]
                )
            )
            self.words, self.sizes, self.uses = (
                self.words.take(retained),
                self.sizes[retained],
                self.uses[retained],
            )
        input_indices = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        self.uses += input_indices >= 0
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = self.plain.takes(distinct_words.take(misses))
        for indices, encode in (
            (misses[is_plain], self.plain.encode),
            (misses[~is_plain], self._encode_words),
        ):
            cache_indices[indices] = len(self.words) + np.arange(len(indices))
            self._learn(distinct_words.take(indices), encode)
        return cache_indices

    def _learn(self, words: pa.Array, encode: Callable) -> None:
        token_ids, sizes = [self.ids], [self.sizes]
        for batch in batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL):
            batch_token_ids, batch_sizes = encode(batch)
            token_ids.append(batch_token_ids)
            sizes.append(batch_sizes)
        self.words = pa.concat_arrays([self.words, words])
        self.ids, self.sizes = np.concatenate(token_ids), np.concatenate(sizes)
        self.uses = np.append(self.uses, np.ones(len(words), np.int64))

    def _encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoding.word_ids, np.intp), minlength=len(words))
        return np.array(encoding.ids, np.uint32), sizes
