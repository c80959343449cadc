"""Tests for the corpus queries and pipeline on sample data, synthetic rows and empty tables."""

from __future__ import annotations

from base64 import b64encode
from random import Random
from statistics import median
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from bankloom.llm import language_id, queries, sql
from bankloom.llm.__main__ import parse_arguments, run_command
from bankloom.llm.corpus import sample_per_label
from bankloom.session import run_in_parallel
from bankloom.sources.folders import materialize
from tests.comparison import assert_matches_sql

QUERIES = [
    query
    for name, query in vars(queries).items()
    if getattr(query, "__module__", "") == queries.__name__ and not name.startswith("_")
]


@pytest.mark.parametrize(
    "name", ["repeated_passages", "benchmark_contamination", "exact_duplicates"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample_dir),
        getattr(sql, name.upper()),
        sample_dir,
    )


def test_empty_tables_give_empty_results(spark, sample_dir, tmp_path):
    for name in ("documents", "benchmark", "labels"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    results = run_in_parallel(
        spark,
        lambda query: query(spark, str(tmp_path)).collect(),
        [corpus_pipeline.run, *QUERIES],
    )
    assert results == [[]] * 10


def test_each_stage_drops_only_expected_documents(spark, documents, tmp_path):
    rng = Random(1)

    def random_text(n_words):
        return " ".join(
            "".join(rng.choices("etaoinshr", k=rng.randrange(2, 7)))
            for _ in range(n_words)
        )

    clean = random_text(50)
    duplicate = random_text(50)
    long_text = random_text(60_000)
    question = random_text(20)
    texts = [
        clean,
        None,
        "",
        "12 34",
        "совсем другое письмо",
        duplicate,
        f"{duplicate} ",
        long_text,
        f"{long_text} more",
    ]
    texts += [f"{random_text(50)} {question}", f"{random_text(500)} {question}"]
    rows = [(n, text, None if n in (0, 4) else "en") for n, text in enumerate(texts)]
    docs = documents([*rows, rows[0], (None, random_text(9), "en")])
    pq.write_table(
        pa.table({"item_id": [1], "text": [question]}), tmp_path / "benchmark.parquet"
    )
    stage_ids, columns = [], docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert name == "packing" or docs.columns == columns
        stage_ids.append(
            sorted(row.doc_id for row in docs.collect() if row.start in ("extra", 0))
        )
    assert stage_ids == [
        [0, 5, 6, 7, 8, 9, 10],
        [0, 6, 7, 8, 9, 10],
        [0, 6, 7, 9, 10],
        [0, 6, 7, 10],
        [0, 6, 7, 10],
    ]


def test_language_filter_drops_gibberish_and_keeps_clean_text_of_any_length_or_script(
    spark, documents, sample_dir
):
    rng = Random(4)
    clean = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("text", "lang")
        .collect()
    )
    # The CJK texts and the gibberish are synthetic test data.
    ideographs = [chr(0x4E00 + n) for n in range(3000)]
    weights = [1 / (n + 10) for n in range(3000)]
    clean += [
        ("".join(rng.choices(ideographs, weights, k=size)), "zh")
        for size in range(100, 600, 10)
    ]
    gibberish = []
    for size in (300, 1000, 5000):
        noise = rng.randbytes(size)
        gibberish += [
            "".join(rng.choices(f"{ascii_lowercase}    ", k=size)),
            b64encode(noise).decode(),
            noise.hex(),
        ]
    docs = documents(
        [
            (n, *row)
            for n, row in enumerate([*clean, *((text, "en") for text in gibberish)])
        ]
    )
    filtered = corpus_pipeline.keep_known_languages(spark, docs, sample_dir)
    assert sorted(row.doc_id for row in filtered.collect()) == list(range(len(clean)))


def test_language_filter_trains_on_all_labelled_documents(spark, documents, tmp_path):
    labels = spark.range(2100).selectExpr("id AS doc_id", "'sr' AS label")
    latin_ids = {row.doc_id for row in sample_per_label(labels, 2000).collect()}
    docs = documents(
        [(n, "dobar dan" if n in latin_ids else "добар дан", "sr") for n in range(2100)]
    )
    assert (
        corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).count() == 2100
    )


def test_median_scores_use_all_correct_predictions(spark):
    rng = Random(5)
    scores = {
        "de": [rng.random() for _ in range(900)],
        "en": rng.choices([0.1, 0.4, 0.8], k=701),
        "fr": [0.3],
    }
    rows = [(lang, lang, score) for lang in scores for score in scores[lang]] + [
        ("de", "fr", 0.9),
        (None, "es", 0.9),
    ]
    predictions = spark.createDataFrame(
        rows, "lang string, lang_pred string, score double"
    )
    assert dict(language_id.median_scores(predictions).collect()) == {
        lang: median(scores[lang]) for lang in scores
    }


def test_pipeline_resumes_at_failed_stage(spark, monkeypatch, tmp_path):
    pq.write_table(
        pa.table({"doc_id": [1, 2, 3], "text": ["a", "b", "c"]}),
        tmp_path / "documents.parquet",
    )

    def run_pipeline(**conditions):
        stages = [
            (name, lambda _, docs, __, cond=cond: docs.filter(cond))
            for name, cond in conditions.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run_with_checkpoints(
            spark, str(tmp_path), str(tmp_path / "stages")
        )

    with pytest.raises(Exception, match="stopped in the write"):
        run_pipeline(
            first="doc_id > 1",
            second="assert_true(doc_id < 3, 'stopped in the write') IS NULL",
        )
    assert run_pipeline(first="false", second="doc_id < 3").collect() == [(2, "b")]


def test_cli_command_writes_report(spark, tmp_path):
    pq.write_table(
        pa.table({"doc_id": [1, 2, 3], "text": ["a b", "a  b", "c"]}),
        tmp_path / "documents.parquet",
    )
    run_command(
        spark,
        parse_arguments(
            ["exact-copies", "--data", str(tmp_path), "--out", f"{tmp_path}/copies"]
        ),
    )
    report = spark.read.parquet(f"{tmp_path}/copies")
    assert dict(report.select("doc_id", "keep_id").collect()) == {1: 2, 2: 2, 3: 3}
