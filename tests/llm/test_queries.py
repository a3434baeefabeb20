"""Tests for the queries and the pipeline on sample tables and empty tables."""

import hashlib
import zlib

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from simmerpot.llm import decontamination, queries
from simmerpot.llm.tables import read_table as read_corpus
from simmerpot.session import session_settings
from simmerpot.sources.scratch import materialize
from tests.llm.corpus import (
    BATCH_BYTES_KEY,
    CONFLICTING_COLUMNS,
    documents,
    edge_case_rows,
    random_text,
    mutate_text,
    write_corpus,
)
from tests.support import read_table, collect_rows


def in_fold(doc_id: int, fold: int, num_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold


def test_predicts_languages_of_held_out_documents(spark, sample_dir):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table(sample_dir, "documents")
    }
    rows = queries.predict_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        i: in_fold(i, 2, 4) for i in true_labels
    }
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_predicts_toxicity_of_held_out_documents(spark, sample_dir):
    true_labels = {
        label["doc_id"]: label["toxic"] for label in read_table(sample_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(row.held_out == in_fold(row.doc_id, 0, 5) for row in rows)
    for label, min_recall in ((1, 0.8), (0, 0.9)):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_near_duplicates_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.NEAR_DUPLICATES_SQL).to_arrow_table()
    assert collect_rows(queries.near_duplicates(spark, sample_dir)) == collect_rows(
        expected
    )


def test_repeats_over_50_words_under_400_bytes_are_reported_but_not_removed(
    spark, tmp_path
):
    words = [f"w{n}" for n in range(101)]
    passages = [" ".join(words[:51]), " ".join(words[51:])] * 2
    texts = [
        f"{random_text(n, 30)} {passage} {random_text(-n - 1, 30)}"
        for n, passage in enumerate(passages)
    ]
    rows = [(n, text, "en", "web", len(text)) for n, text in enumerate(texts)]
    result = queries.repeated_strings(spark, write_corpus(tmp_path, documents=rows))
    assert sorted(map(tuple, result.collect())) == [
        (n, len(text), 0, 0, hashlib.sha256(text.encode()).hexdigest(), repeated_words)
        for n, (text, repeated_words) in enumerate(zip(texts, [51, 0, 51, 0]))
    ]


def test_each_pipeline_stage_produces_expected_output(spark, sample_dir):
    sample = read_corpus(spark, sample_dir, "documents").filter(
        "n_chars between 1500 and 4000"
    )
    leaked_item, *_ = items = [
        item["text"] for item in read_table(sample_dir, "benchmark")
    ]
    clean = [
        doc for doc in sample.take(60) if not any(item in doc.text for item in items)
    ]
    rows = [tuple(doc) for doc in clean]
    rows += [
        (5000, clean[0].text, "en", "src0", 1),
        (5001, mutate_text(clean[1].text, 2, 0), "en", "src0", 1),
        (
            5002,
            f"{clean[2].text[:700]} {leaked_item} {clean[3].text[:700]}",
            "en",
            "src0",
            1,
        ),
        (5003, random_text("no language", 200, "qxz"), None, None, None),
        *((*row, None, None, None) for row in edge_case_rows()),
    ]
    docs = documents(spark, rows, "lang string, source string, n_chars bigint")
    input_dtypes, outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_dir), "stage")
        assert docs.dtypes == input_dtypes
        outputs.append(docs.collect())
    identified, deduplicated, decontaminated, _ = (
        {row.doc_id for row in output} for output in outputs
    )

    assert identified >= {doc.doc_id for doc in clean} | {5000, 5001, 5002}
    assert not identified & {5003, 9000, 9001, 9002}
    assert {5000, 5001} <= identified - deduplicated and len(
        identified - deduplicated
    ) < 10
    assert deduplicated - decontaminated == {5002}
    assert {
        row[name] for row in outputs[-1] for name in CONFLICTING_COLUMNS.split()
    } == {"extra"}
    words_before, words_after = (
        sum(len(row.text.split()) for row in output) for output in outputs[-2:]
    )
    assert (
        words_after == pytest.approx(words_before, abs=20)
        and outputs[-1] != outputs[-2]
    )

    stored = corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir).collect()
    assert sorted(str(row.doc_id) for row in stored) == sorted(
        str(row.doc_id) for row in outputs[-1]
    )


def test_pipeline_fits_decontamination_on_every_document(spark, tmp_path, monkeypatch):
    fitted_texts = []
    original_fit = decontamination.fit_projection

    def spy_fit(texts, *args):
        fitted_texts.extend(row.text for row in texts.collect())
        return original_fit(texts, *args)

    monkeypatch.setattr(decontamination, "fit_projection", spy_fit)
    item = random_text("item", 40)
    texts = [
        mutate_text(item, 8, 0),
        *(f"{random_text(n, 100)} " * 200 for n in range(40)),
    ]
    docs = documents(
        spark, [(n, text, "web") for n, text in enumerate(texts)], "source string"
    )
    corpus_dir = write_corpus(tmp_path, benchmark=[(1, item)])

    decontaminated = corpus_pipeline.drop_benchmark_leaks(spark, docs, corpus_dir)
    assert sorted(row.doc_id for row in decontaminated.collect()) == list(
        range(1, len(texts))
    )
    assert sorted(map(hash, fitted_texts)) == sorted(map(hash, [item, *texts]))


@pytest.mark.parametrize(
    "stage",
    [corpus_pipeline.keep_identified_languages, corpus_pipeline.drop_benchmark_leaks],
)
def test_stage_output_uses_small_arrow_batches(spark, tmp_path, stage):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    rows = [(1, random_text("page", 2_000), "en", "web")] * 400
    docs = documents(spark, rows, "lang string, source string").coalesce(1)
    with session_settings(spark, {BATCH_BYTES_KEY: "64m"}):
        result = stage(
            spark,
            docs,
            write_corpus(tmp_path, benchmark=[(1, random_text("item", 40))]),
        )
        batch_sizes = [
            row.size
            for row in result.select("text")
            .mapInArrow(get_batch_sizes, "size long")
            .collect()
        ]
    assert max(batch_sizes) < 2_500_000 and sum(batch_sizes) > 5_000_000


@pytest.mark.parametrize(
    "query",
    [
        queries.toxicity_scores,
        queries.repeated_paragraphs,
        queries.repeated_strings,
        queries.near_duplicates,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
