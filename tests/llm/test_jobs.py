"""End-to-end tests for the corpus jobs on the sample tables."""

import hashlib
import zlib

import pandas as pd
import pytest

from stayframe.llm import jobs
from stayframe.llm.__main__ import main
from tests.comparing import assert_same_rows, collect_sorted_rows, run_reference_sql
from tests.llm.corpus import make_df_from_rows
from tests.llm.test_pii import core_spans
from tests.llm.test_secret_scan import match_known_patterns


@pytest.fixture(scope="module")
def beside_documents(spark, sample_dir):
    """Return a job runner that asserts one output row per document and joins in the documents."""
    documents = pd.read_parquet(f"{sample_dir}/documents.parquet")

    def run_and_join(job) -> pd.DataFrame:
        result = job(spark, sample_dir).toArrow().to_pandas()
        assert sorted(result.doc_id) == sorted(documents.doc_id)
        return result.merge(documents)

    return run_and_join


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def in_fold(df: pd.DataFrame, fold: int, of: int) -> list[bool]:
    return [zlib.crc32(str(doc_id).encode()) % of == fold for doc_id in df.doc_id]


@pytest.mark.parametrize(
    ("job", "scan", "kind"),
    [
        (
            jobs.secret_spans,
            lambda text: sorted(match_known_patterns(text), key=lambda s: s[1]),
            "assign",
        ),
        (jobs.pii_spans, core_spans, "card"),
    ],
)
def test_span_digests_match_reference_scanner(beside_documents, job, scan, kind):
    result = beside_documents(job)
    expected_spans = list(map(scan, result.text))
    serialized = [
        ",".join("{}:{}:{}".format(*span) for span in doc_spans)
        for doc_spans in expected_spans
    ]
    assert list(result[f"n_{kind}"]) == [
        sum(span[0] == kind for span in doc_spans) for doc_spans in expected_spans
    ]
    assert list(result.base_sha256) == list(map(sha256, serialized))
    assert any(serialized) and all(map(str.startswith, result.spans, serialized))

    # In the sample data, the only spans beyond the base kinds are adjacent card numbers.
    for text, all_spans, base_spans in zip(result.text, result.spans, serialized):
        for extra_span in filter(None, all_spans.removeprefix(base_spans).split(",")):
            extra_kind, start, end = extra_span.split(":")
            assert extra_kind == "embedded_card"
            assert core_spans(text[int(start) : int(end)]) == [("card", 0, 16)]


def test_secret_spans_are_per_row_with_null_or_duplicate_ids(spark, tmp_path):
    # Dummy password, used only for this test.
    secret = "password=hunter22"
    rows = [
        (None, secret),
        (1, "ok"),
        (1, secret),
        (1, f"a {secret}"),
        (2, secret),
        (2, secret),
        (3, None),
    ]
    make_df_from_rows(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(
        jobs.secret_spans(spark, str(tmp_path)), "doc_id", "n_assign", "spans"
    ) == [
        (None, 1, "assign:0:17"),
        (1, 0, ""),
        (1, 1, "assign:0:17"),
        (1, 1, "assign:2:19"),
        (2, 1, "assign:0:17"),
        (2, 1, "assign:0:17"),
        (3, 0, ""),
    ]


def test_tokens_decode_to_original_text(beside_documents):
    result = beside_documents(jobs.token_round_trip)
    assert list(result.decoded_sha256) == list(map(sha256, result.text))


def test_language_classifier_accuracy_on_held_out_documents(beside_documents):
    result = beside_documents(jobs.language_labels)
    assert list(result.held_out) == in_fold(result, 2, of=4)
    assert (result.lang == result.lang_pred)[result.held_out].mean() > 0.98


def test_quality_classifier_accuracy_on_held_out_documents(
    beside_documents, sample_dir
):
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
    result = beside_documents(jobs.quality_scores).merge(labels)
    assert list(result.held_out) == in_fold(result, 0, of=5)
    assert (result.quality == result.predicted)[result.held_out].mean() > 0.95


def test_language_model_beats_unigram_baseline_on_held_out_documents(beside_documents):
    result = beside_documents(jobs.language_model_scores)
    assert list(result.held_out) == in_fold(result, 1, of=5)
    assert set(result.train_tokens) == {result.n_tokens[~result.held_out].sum()}
    assert (result.score > result.base_score)[result.held_out].mean() > 0.9


@pytest.mark.parametrize("job", [jobs.near_duplicate_groups, jobs.nearest_vectors])
def test_jobs_match_reference_sql(spark, sample_dir, job):
    assert_same_rows(
        job(spark, sample_dir), run_reference_sql(job.__name__, sample_dir)
    )


def test_cli_writes_job_output(spark, samples, tmp_path):
    data_dir = str(samples / "sf0.001")
    output_dir = str(tmp_path / "fingerprints")
    main(["document_fingerprints", "--data", data_dir, "--output", output_dir], spark)
    assert (
        spark.read.parquet(output_dir).count()
        == jobs.read_table(spark, data_dir, "documents").count()
    )
