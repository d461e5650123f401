"""End-to-end tests of the corpus jobs and pipeline on sample, edge-case and empty tables."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from facetwise.catalogue import get_reference_sql
from facetwise.llm import __main__ as command_line
from facetwise.llm import jobs
from facetwise.sources.store import Store
from tests.comparing import (
    assert_same_rows,
    sort_values,
    rows,
    run_reference_sql,
    read_table_rows,
)
from tests.llm import test_exact_dedup, test_jaccard_join
from tests.llm.texts import EDGE_CASE_ROWS

# Expected results on the edge-case tables for jobs that output words, phrases or vectors.
NON_DOCUMENT_JOB_RESULTS = {
    jobs.spelling_variants: [],
    jobs.leading_collocations: [],
    jobs.near_duplicate_embeddings: [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ],
}


@pytest.fixture(scope="module")
def sample_texts(sample_dir):
    return sorted(
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(sample_dir, "documents")
    )


@pytest.fixture(scope="module", params=[len(EDGE_CASE_ROWS), 0], ids=["odd", "empty"])
def awkward_dir(request, frame, odd_docs, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    tables = {
        "documents": odd_docs.withColumn("lang", F.when(F.col("doc_id") > 4, "en")),
        "labels": frame(
            "doc_id long, quality int, toxic int",
            (4, 1, 0),
            (6, 1, None),
            (6, 1, 1),
            (None, None, None),
        ),
        "embeddings": frame(
            "vec_id long, embedding array<float>, label int",
            (1, [1.0], 0),
            (2, [2.0], 0),
            (3,),
        ),
        "benchmark": frame(
            "item_id long, text string", (1, "under the same"), (1, None), (None, "")
        ),
    }
    for name, df in tables.items():
        df.limit(request.param).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.mark.parametrize(
    "job", [job for job in jobs.JOBS if job not in NON_DOCUMENT_JOB_RESULTS]
)
def test_every_edge_case_document_has_a_result(spark, awkward_dir, job):
    expected = {doc["doc_id"] for doc in read_table_rows(awkward_dir, "documents")}
    assert {row.doc_id for row in job(spark, awkward_dir).collect()} == expected


@pytest.mark.parametrize("job", NON_DOCUMENT_JOB_RESULTS)
def test_non_document_jobs_handle_edge_case_tables(spark, awkward_dir, job):
    assert rows(job(spark, awkward_dir)) == (
        NON_DOCUMENT_JOB_RESULTS[job]
        if read_table_rows(awkward_dir, "documents")
        else []
    )


@pytest.mark.parametrize("job", [job for job in jobs.JOBS if get_reference_sql(job)])
def test_job_matches_reference_sql(spark, sample_dir, job):
    assert_same_rows(
        job(spark, sample_dir).toArrow(),
        run_reference_sql(get_reference_sql(job), sample_dir),
    )


def test_cli_saves_result(spark, sample_dir, sample_texts, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    command_line.main(
        [
            "exact_duplicates",
            "--data",
            sample_dir,
            "--save",
            str(tmp_path / "copies.parquet"),
        ]
    )
    assert len(read_table_rows(tmp_path, "copies")) == len(sample_texts)


def test_stored_token_ids_match_tokenizer_output(spark, sample_dir, sample_texts):
    tokenizer = Tokenizer.from_file(
        str(jobs.get_tokenizer_path(jobs.WORD_TOKENIZER_FILE))
    )
    expected = []
    offset = 0
    for doc_id, text in sample_texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [jobs.EOS_TOKEN_ID]
        expected.append((doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        offset += len(ids)
    assert rows(jobs.stored_token_ids(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    "job, table, truth, guess, hold_out, least",
    [
        (jobs.document_languages, "documents", "lang", "lang_pred", (0, 5), 0.98),
        (jobs.toxicity_scores, "labels", "toxic", "predicted", (0, 5), 0.9),
        (jobs.quality_scores, "labels", "quality", "predicted", (2, 4), 0.95),
    ],
)
def test_held_out_recall_per_class(
    spark, data_root, job, table, truth, guess, hold_out, least
):
    data_dir = data_root / "sf0.1"
    results = {row.doc_id: row for row in job(spark, str(data_dir)).collect()}
    fold, num_folds = hold_out
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % num_folds == fold)
        for doc_id, row in results.items()
    )
    assert all(0 <= row.score <= 1 for row in results.values())
    labelled = [
        (row[truth], results[row["doc_id"]]) for row in read_table_rows(data_dir, table)
    ]
    for value in {value for value, _ in labelled}:
        assert (
            np.mean(
                [
                    row[guess] == value
                    for label, row in labelled
                    if label == value and row.held_out
                ]
            )
            >= least
        )


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, sample_dir, tmp_path
):
    encoded_df = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    stages = [
        Store(spark, tmp_path).read(name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        stage.schema == spark.read.parquet(f"{sample_dir}/documents.parquet").schema
        for stage in stages
    )
    high_quality, exact_deduped, near_deduped, decontaminated = (
        dict(rows(stage, "doc_id", "text")) for stage in stages
    )

    assert set(high_quality) == {
        row.doc_id
        for row in jobs.quality_scores(spark, sample_dir).collect()
        if row.predicted
    }
    assert set(exact_deduped) == {
        keep_id for _, keep_id, *_ in test_exact_dedup.brute_force(high_quality.items())
    }
    assert set(near_deduped) == {
        component
        for *_, component in test_jaccard_join.brute_force(exact_deduped.items())
    }
    contamination = run_reference_sql(
        get_reference_sql(jobs.benchmark_contamination), sample_dir
    ).to_pylist()
    assert set(decontaminated) == set(near_deduped) - {
        row["doc_id"] for row in contamination if row["contaminated"]
    }
    assert (
        len(high_quality)
        > len(exact_deduped)
        > len(near_deduped)
        > len(decontaminated)
        > 0
    )

    tokenizer = SentencePieceProcessor(
        model_file=str(jobs.get_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE))
    )
    expected = sort_values(
        (doc_id, tokenizer.encode(text), True)
        for doc_id, text in decontaminated.items()
    )
    assert rows(encoded_df, "doc_id", "token_ids", "round_trip") == expected
    assert (
        corpus_pipeline.run(spark, sample_dir, str(tmp_path)).inputFiles()
        == encoded_df.inputFiles()
    )


def test_pipeline_handles_edge_case_tables(spark, awkward_dir):
    expected = (
        [(None,), (-7,), (4,), (6,), (8,), (9,), (2**62,)]
        if read_table_rows(awkward_dir, "documents")
        else []
    )
    assert rows(corpus_pipeline.run(spark, awkward_dir), "doc_id") == expected


@pytest.mark.parametrize(
    "stage, dropped",
    [
        ("exact_dedup", [None, 2, 6]),
        ("near_dedup", [5]),
        ("decontamination", [6]),
        ("sentencepiece", []),
    ],
)
def test_downstream_stages_handle_edge_case_rows_in_isolation(
    spark, awkward_dir, stage, dropped
):
    docs = spark.read.parquet(f"{awkward_dir}/documents.parquet")
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs, awkward_dir)
    assert Counter(rows(result_df, "doc_id")) == Counter(
        rows(docs, "doc_id")
    ) - Counter(zip(dropped))
    assert stage == "sentencepiece" or result_df.dtypes == docs.dtypes
