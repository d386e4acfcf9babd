"""Corpus pipeline: filter, deduplicate, decontaminate, mix and encode documents into training tokens.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables. All but
the last return the retained documents with the input schema. Every stage drops rows with a null
`doc_id`, deduplicates by `doc_id`, and returns an empty result for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import (
    corpus,
    decontamination,
    mixing,
    near_duplicates,
    quality,
    queries,
)
from skyledger.llm.progress import CheckpointStore
from skyledger.session import build_session
from skyledger.sources.scratch import materialize_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents similar to those labelled high quality, dropping null and blank texts."""
    return quality.select_similar(docs, queries.get_high_quality_ids(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest `doc_id` in each group."""
    return near_duplicates.deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    return decontamination.decontaminate(docs, corpus.read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, rebalancing across sources, languages and topics."""
    return mixing.sample_mixture(docs)


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write compressed token files and return each document's location and checksum."""
    return queries.token_checksums(docs, path)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_files", encode_tokens),
]


def run_stages(
    spark: SparkSession,
    sf_dir: str,
    token_folder: str | None = None,
    work_folder: str | None = None,
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each stage's name and output, materialized as Parquet for the next stage to read.

    Token files are persisted in `token_folder`, if given. If `work_folder` is set, each stage's output
    documents are checkpointed there, and a rerun with that folder resumes after the last completed stage.
    """
    checkpoint_store = (
        CheckpointStore(spark, work_folder, sf_dir) if work_folder else None
    )
    docs = corpus.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if stage is encode_tokens:
            docs = materialize_parquet(stage(spark, docs, sf_dir, token_folder), name)
        elif checkpoint_store:
            docs = checkpoint_store.result(name, partial(stage, spark, docs, sf_dir))
        else:
            docs = materialize_parquet(stage(spark, docs, sf_dir), name)
        yield name, docs


def run(
    spark: SparkSession,
    sf_dir: str,
    token_folder: str | None = None,
    work_folder: str | None = None,
) -> DataFrame:
    """Run all stages and return the final output of `run_stages`."""
    *_, (_, encoded_df) = run_stages(spark, sf_dir, token_folder, work_folder)
    return encoded_df


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line and print the document count after each stage."""
    parser = ArgumentParser(
        description="Turn a folder of corpus tables into training tokens."
    )
    parser.add_argument(
        "data_dir", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("token_folder", help="a new folder for the token files")
    parser.add_argument(
        "--work-folder", help="keep finished stages here, and go on after them"
    )
    args = parser.parse_args(argv)
    for name, stage_df in run_stages(
        build_session(), args.data_dir, args.token_folder, args.work_folder
    ):
        print(f"{name}: {stage_df.count()} documents", flush=True)
    print(
        f"{stage_df.groupBy().sum('n_tokens').first()[0] or 0} tokens in {args.token_folder}"
    )


if __name__ == "__main__":
    main()
