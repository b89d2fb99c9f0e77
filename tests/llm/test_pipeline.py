"""Per-stage and end-to-end tests for the corpus pipeline. All PII is synthetic."""

import random

import pytest

import corpus_pipeline
from stayframe.frames import create_small_df
from stayframe.llm.scratch import store
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(19)
    original_text = generate_text(rng, 300)
    multilingual_text = " ".join(
        [
            generate_text(rng, 40, "ka"),
            generate_text(rng, 30, "sch"),
            generate_text(rng, 40, "zh"),
        ]
    )
    rows = [
        (1, original_text, "ka", "a"),
        (1, original_text, "ka", "a"),
        (2, replace_random_words(rng, original_text, 2), "ka", "b"),
        (3, None, "ka", "a"),
        (4, "", None, None),
        (5, "12 + 34", "ka", "a"),
        (6, multilingual_text, None, "a"),
        (7, f"{generate_text(rng, 30)} ann@example.org", "ka", "a"),
        (None, generate_text(rng, 30, "sch"), None, None),
        (8, generate_text(rng, 60_000), "ka", "a"),
    ]
    lang_source_pairs = [("ka", "b"), ("sch", "c"), ("zh", "c")] * 100
    rows += [
        (doc_id, generate_text(rng, 200, pair[0]), *pair)
        for doc_id, pair in enumerate(lang_source_pairs, 100)
    ]
    return create_small_df(
        spark, [(*row, row[1] and len(row[1]) or None) for row in rows], DOCUMENT_SCHEMA
    )


@pytest.fixture(scope="module")
def after(spark, documents):
    """Run the stages in sequence on input with extra columns and return the outputs by stage name."""
    conflicting_columns = (
        "row",
        "lang_score",
        "kept",
        "pii",
        "redacted",
        "copies",
        "digest",
    )
    docs = with_conflicting_columns(documents, *conflicting_columns)
    results = {"start": docs}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = store(stage(spark, docs, "unused"))
    return results


def get_injected_doc_ids(df) -> list:
    return [
        doc_id
        for (doc_id,) in collect_sorted_rows(df.select("doc_id"))
        if doc_id is None or doc_id < 100
    ]


def test_all_stages_except_last_preserve_schema(after):
    *upstream_dfs, final_df = after.values()
    assert all(df.dtypes == after["start"].dtypes for df in upstream_dfs)
    assert collect_sorted_rows(
        upstream_dfs[-1].select("row", "lang_score", "pii").distinct()
    ) == [("extra",) * 3]
    assert final_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        "lossless",
    ]


def test_drops_texts_without_dominant_language(after):
    assert get_injected_doc_ids(after["language_id"]) == [None, 1, 1, 2, 7, 8]
    assert after["language_id"].count() == 306
    assert after["language_id"].filter("doc_id IS NULL").first().lang == "sch"


def test_keeps_one_document_per_near_duplicate_group(after):
    assert get_injected_doc_ids(after["near_dedup"]) == [None, 1, 7, 8]
    assert after["near_dedup"].count() == 304


def test_redaction_changes_only_pii(after):
    (changed_row,) = after["pii"].exceptAll(after["near_dedup"]).collect()
    assert changed_row.text.endswith(" <EMAIL>") and changed_row.n_chars == len(
        changed_row.text
    )


def test_mixing_upsamples_and_downsamples_sources(after):
    counts = dict(collect_sorted_rows(after["mixing"].groupBy("source").count()))
    assert counts[None] == 3 and counts["b"] > 140 and counts["c"] < 80


def test_tokenizes_every_copy_losslessly(after):
    assert collect_sorted_rows(after["bpe"].select("doc_id")) == collect_sorted_rows(
        after["mixing"].select("doc_id")
    )
    assert after["bpe"].filter("NOT lossless OR n_tokens != size(token_ids)").isEmpty()


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_pass_through_null_and_empty_texts(spark, stage):
    docs = create_small_df(
        spark, [(None,) * 5, (1, "", None, None, 0)], DOCUMENT_SCHEMA
    )
    result_df = stage(spark, docs, "unused")
    common_columns = [name for name in docs.columns if name in result_df.columns]
    assert collect_sorted_rows(result_df, *common_columns) == collect_sorted_rows(
        docs, *common_columns
    )


def test_pipeline_handles_empty_input(spark, documents, tmp_path):
    documents.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens_df.isEmpty() and "token_ids" in tokens_df.columns
