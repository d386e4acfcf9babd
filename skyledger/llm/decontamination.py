"""Detect benchmark contamination in training documents, using one suffix array per corpus shard.

The search is partition-local: each task indexes the shards it reads and searches them for every
suffix of every benchmark item. Words are runs of letters, digits and non-ASCII characters, with A-Z
lower-cased. They are compared exactly, not by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import corpus
from skyledger.llm.batches import (
    WordSpans,
    iter_chunks,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
)
from skyledger.llm.suffix_array import SuffixArray
from skyledger.operators.skew import ensure_parallelism

MIN_WORDS = 10
SHARD_BYTES = 2 << 20
BLOCK_BYTES = 8 << 20

_MATCHES_SCHEMA = (
    "doc_id long, n_words long, "
    "matches array<struct<start: long, length: long, item_id: string, item_start: long>>"
)


def find_matches(
    docs: DataFrame,
    items: DataFrame,
    min_words: int = MIN_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find verbatim matches between each document and the benchmark `items` (`item_id`, `text`).

    A match spans at least `min_words` words, or all of a shorter item. Returns one row per document:

    - `matches`: all maximal matches, with `start`, `length`, `item_id` and `item_start`,
      ordered by start. Lengths and zero-based offsets are in words;
    - `n_words`, `n_hit` (words covered by a match), `longest_match` and the sorted `item_ids` as strings;
    - `contaminated`: whether there is any match.

    The benchmark size is computed eagerly, and items are sent to tasks in blocks of about `block_bytes`;
    each block costs one corpus scan. Null or empty texts have no words and never match. Items without
    words are ignored and duplicate items count once. Items with a null id still match, but are omitted
    from `item_ids`. Documents with a null id are dropped and the rest are deduplicated by id.
    If the benchmark is empty, no document is contaminated.
    """
    texts_df = ensure_parallelism(corpus.select_texts(docs), "doc_id")
    blocks = _iter_item_blocks(items, block_bytes)
    matches_df = reduce(
        DataFrame.union,
        (_search_block(texts_df, block, min_words, shard_bytes) for block in blocks),
    )

    matches = F.sort_array(F.array_distinct(F.flatten(F.collect_list("matches"))))
    return (
        matches_df.groupBy("doc_id", "n_words")
        .agg(matches.alias("matches"))
        .withColumns(
            {
                "n_hit": _count_covered_words(F.col("matches")),
                "longest_match": F.coalesce(F.array_max("matches.length"), F.lit(0)),
                "item_ids": F.sort_array(
                    F.array_distinct(F.array_compact("matches.item_id"))
                ),
                "contaminated": F.size("matches") > 0,
            }
        )
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    min_words: int = MIN_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the documents with no benchmark match, as defined by `find_matches`, keeping all columns.

    Each shard is searched and filtered in the same task, which avoids joining the texts to a list of ids.
    """
    corpus.limit_arrow_batch_size(docs.sparkSession)
    docs = ensure_parallelism(corpus.deduplicate_by_id(docs), "doc_id")
    for block in _iter_item_blocks(items, block_bytes):
        docs = docs.filter(~_has_match(block, min_words, shard_bytes))
    return docs


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the distinct items with non-null text as Arrow tables of about `block_bytes` each."""
    items = items.select(F.col("item_id").cast("string"), "text").dropna(subset="text")
    block_count = corpus.shard_count(items, block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), block_count)
    return (
        items.filter(block_id == i).distinct().toArrow() for i in range(block_count)
    )


def _has_match(block: pa.Table, min_words: int, shard_bytes: int) -> Column:
    """Return a boolean column indicating whether `text` matches any item in the block."""

    @F.arrow_udf("boolean")
    def is_contaminated(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        benchmark = _BenchmarkIndex(block, min_words)
        for texts in batches:
            shards = (
                WordSpans.of(pc.ascii_lower(shard))
                for _, shard in iter_chunks(texts, shard_bytes)
            )
            match_counts = [
                pc.list_value_length(benchmark.matches_in(words)) for words in shards
            ]
            yield pc.greater(pa.concat_arrays(match_counts), 0)

    # Mark as nondeterministic so Spark cannot push the filter below the repartition that parallelizes small tables.
    return is_contaminated.asNondeterministic()("text")


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. `matches` must be sorted by start."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["length"])
        word_count = acc["words"] + end - F.greatest(acc["end"], match["start"])
        return F.struct(word_count.alias("words"), end.alias("end"))

    return F.aggregate(
        matches, F.expr("named_struct('words', 0L, 'end', 0L)"), merge_match
    )["words"]


def _search_block(
    texts_df: DataFrame, block: pa.Table, min_words: int, shard_bytes: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = _BenchmarkIndex(block, min_words)
        for batch in batches:
            for row_slice, shard in iter_chunks(batch["text"], shard_bytes):
                words = WordSpans.of(pc.ascii_lower(shard))
                result_cols = {
                    "n_words": words.counts,
                    "matches": benchmark.matches_in(words),
                }
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice]} | result_cols
                )

    return texts_df.mapInArrow(search_partition, _MATCHES_SCHEMA)


class _BenchmarkIndex:
    """A block of benchmark items concatenated into one word sequence, with a separator after each item."""

    def __init__(self, block: pa.Table, min_words: int) -> None:
        words = WordSpans.of(
            pc.ascii_lower(block["text"].cast(pa.string()).combine_chunks())
        )
        self.item_ids = block["item_id"].combine_chunks()
        self.words = words.spelled().dictionary_encode()
        self.counts = words.counts
        self.item_starts = sizes_to_offsets(words.counts + 1)
        min_lengths = np.clip(words.counts, 1, min_words)
        n_suffixes = words.counts - min_lengths + 1
        self.starts = concat_ranges(self.item_starts[:-1], n_suffixes)
        self.least = np.repeat(min_lengths, n_suffixes)

    def matches_in(self, words: WordSpans) -> pa.Array:
        """Return a list of matches for each document in a shard."""
        encoded = words.spelled().dictionary_encode()
        # End each document with a unique sentinel so that matches and suffix ties cannot cross documents.
        sentinels = len(encoded.dictionary) + np.arange(len(words.counts))
        index = SuffixArray(
            np.insert(encoded.indices.to_numpy(), np.cumsum(words.counts), sentinels)
        )

        shard_word_ids = (
            pc.index_in(self.words.dictionary, encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        patterns = np.insert(
            shard_word_ids[self.words.indices.to_numpy()], np.cumsum(self.counts), -1
        )
        match_batches = index.maximal_matches(patterns, self.starts, self.least)
        block_pos, shard_pos, length = np.hstack(
            [np.empty((3, 0), np.int64), *match_batches]
        )
        block_pos, shard_pos, length = (
            values[shard_pos.argsort()] for values in (block_pos, shard_pos, length)
        )

        doc_starts = sizes_to_offsets(words.counts + 1)
        doc = doc_starts.searchsorted(shard_pos, "right") - 1
        item = self.item_starts.searchsorted(block_pos, "right") - 1
        fields = [
            shard_pos - doc_starts[doc],
            length,
            self.item_ids.take(item),
            block_pos - self.item_starts[item],
        ]
        matches = pa.StructArray.from_arrays(
            fields, ["start", "length", "item_id", "item_start"]
        )
        return to_list_array(matches, np.bincount(doc, minlength=len(words.counts)))
