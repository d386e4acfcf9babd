"""Tests for the document-to-token pipeline stages and the predefined queries on the sample corpus."""

import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from skyledger.llm import corpus, queries, queries_sql, token_files
from skyledger.sources.scratch import materialize_parquet
from tests.compare import assert_same_table
from tests.llm.test_token_files import tokenizer_path
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    documents,
    make_prose,
    words,
)

QUOTE = make_prose(999, 20)


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(
        pa.table({"doc_id": range(100), "quality": pa.array([1] * 100, pa.int32())}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUOTE]}), tmp_path / "benchmark.parquet"
    )
    pq.write_table(DOCUMENTS_SCHEMA.empty_table(), tmp_path / "documents.parquet")
    return str(tmp_path)


@pytest.fixture
def sample(data_root):
    return f"{data_root}/sf0.01"


def test_each_stage_filters_expected_documents(spark, data_dir):
    texts = {doc_id: make_prose(doc_id, 150) for doc_id in range(200)}
    texts |= {
        200: f"{make_prose(200, 90)} {QUOTE}",
        201: texts[3],
        202: f"{texts[4]} kalo",
        203: None,
        204: "",
    }
    texts |= {doc_id: " ### ".join(words(doc_id, 90)) for doc_id in range(205, 230)}
    rows = [
        (doc_id, text, ["a", None][doc_id % 2], ["web", "web", None][doc_id % 3])
        for doc_id, text in texts.items()
    ]
    docs = input_df = documents(spark, rows + rows[:2] + [(None, texts[5])])
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_df.columns
        docs = materialize_parquet(stage(spark, docs, data_dir), name)
        outputs.append(collect_by_id(docs))

    assert [sorted(rows_by_id) for rows_by_id in outputs[:3]] == [
        list(range(count)) for count in (203, 201, 200)
    ]
    assert (
        80 < len(outputs[3]) < 120
        and outputs[4].keys() == outputs[3].keys() < outputs[2].keys()
    )
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for doc_id, row in outputs[4].items():
        ids = tokenizer.encode(texts[doc_id], add_special_tokens=False).ids + [2]
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4"))


def test_pipeline_handles_empty_corpus(spark, data_dir):
    result_df = corpus_pipeline.run(spark, data_dir)
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.isEmpty()
    )


def test_cli_reports_every_stage(spark, data_dir, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    tokens_dir = str(tmp_path / "tokens")
    corpus_pipeline.main(
        [data_dir, tokens_dir, "--work-folder", str(tmp_path / "work")]
    )
    stage_lines = [f"{name}: 0 documents" for name, _ in corpus_pipeline.STAGES]
    assert capsys.readouterr().out.splitlines() == [
        *stage_lines,
        f"0 tokens in {tokens_dir}",
    ]


def test_failed_run_resumes_after_last_completed_stage(
    spark, data_dir, tmp_path, monkeypatch
):
    rows = [{"doc_id": doc_id, "text": make_prose(doc_id, 20)} for doc_id in range(12)]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), f"{data_dir}/documents.parquet"
    )
    calls = []

    def keep_even_ids(spark, docs, sf_dir):
        calls.append("even")
        return docs.filter("doc_id % 2 = 0")

    def fail_on_first_attempt(spark, docs, sf_dir):
        calls.append("late")
        return docs.filter(
            "doc_id > 4"
            if calls.count("late") > 1
            else "isnull(assert_true(doc_id < 9))"
        )

    stages = [
        ("even", keep_even_ids),
        ("late", fail_on_first_attempt),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    work_dir = str(tmp_path / "work")
    tokens_dir = str(tmp_path / "tokens")
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.run(spark, data_dir, tokens_dir, work_dir)

    assert sorted(
        collect_by_id(corpus_pipeline.run(spark, data_dir, tokens_dir, work_dir))
    ) == [6, 8, 10]
    assert sorted(collect_by_id(token_files.read_tokens(spark, tokens_dir))) == [
        6,
        8,
        10,
    ]
    assert calls == ["even", "late", "late"]
    with pytest.raises(ValueError, match="holds work on"):
        corpus_pipeline.run(spark, str(tmp_path / "other"), work_folder=work_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_matches, queries_sql.BENCHMARK_HITS),
        (queries.url_verdicts, queries_sql.URL_RULE_MATCHES),
    ],
    ids=["benchmark", "urls"],
)
def test_queries_match_duckdb_reference(spark, sample, query, statement):
    with duckdb.connect() as connection:
        for name in corpus.SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{sample}/{name}.parquet'")
        expected = connection.sql(statement).to_arrow_table()
    assert_same_table(
        query(spark, sample).select(*expected.column_names).toArrow(), expected
    )


def test_language_accuracy_on_held_out_documents(spark, sample):
    predictions_df = queries.document_languages(spark, sample).join(
        corpus.read(spark, sample, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.97
    )


def test_toxicity_f1_on_held_out_documents(spark, sample):
    predictions_df = queries.toxicity_scores(spark, sample).join(
        corpus.read(spark, sample, "labels"), "doc_id"
    )
    f1_score = "2 * sum(predicted * toxic) / sum(predicted + toxic)"
    assert predictions_df.filter("held_out").selectExpr(f1_score).first()[0] > 0.8
