"""Helpers for building small test corpora. All words, names and numbers are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "count",
    "keep",
    "rank",
    "score",
    "shard",
    "row",
    "chosen_id",
    "class_id",
    "n_tokens",
    "topic",
    "part",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "?!",
    "x",
    "ÉTÉ İß 東京 \U0001f600 é",
    "nul\x00byte",
]


def words(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri vo pe du"
) -> list[str]:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def make_prose(seed: int, num_words: int, **kwargs) -> str:
    return " ".join(words(seed, num_words, **kwargs))


def documents(spark, rows):
    """Build a documents DataFrame from texts (ids from 0) or field tuples, adding CONFLICTING_COLUMNS."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table).withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS}
    )


def collect_by_id(df, id_col: str = "doc_id") -> dict:
    """Collect rows into a dict keyed by `id_col`, asserting that the ids are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def evaluate_on_texts(spark, column, texts) -> list:
    """Evaluate a column expression over `text` and return the results in input order."""
    rows_by_id = collect_by_id(
        documents(spark, texts).select("doc_id", column.alias("found"))
    )
    return [rows_by_id[doc_id]["found"] for doc_id in range(len(texts))]
