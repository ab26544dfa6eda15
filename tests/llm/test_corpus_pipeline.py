"""Tests for the five pipeline stages on a small corpus with known cases. All PII is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tallyard.llm.common.tables import read_table
from tallyard.llm.queries import tokenized_pieces
from tallyard.runtime import small_table
from tallyard.storage.scratch import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    junk,
    make_labels,
    preserves_input_columns,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import rows
from tests.support.faults import simulate_executor_loss

CLEAN, JUNK = range(200), range(200, 260)
EXACT_COPY, NEAR_COPY, PRIVATE, LONG, BLANK = range(260, 265)


def write_corpus(spark, folder, records):
    docs = with_conflicting_columns(
        small_table(spark, records, DOCUMENTS_SCHEMA), "kept", "slot", "spans", "node"
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = make_labels(spark, "quality", [1] * len(CLEAN) + [0] * len(JUNK))
    labels.filter("doc_id % 3 > 0").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    texts = [*map(prose, CLEAN), *map(junk, JUNK), prose(1), f"{prose(2)} more"]
    texts += [f"{prose(999)} jo@example.test", prose(998, 5_000), None]
    sources = ["hot", "hot", "hot", "books", None]
    records = [
        (n, text, None, sources[n % 5], len(text or "")) for n, text in enumerate(texts)
    ]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), records + records[:3])


@pytest.fixture(scope="module")
def outputs(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents")
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, corpus_dir))
    return results


def ids(df):
    return [doc_id for (doc_id,) in rows(df, "doc_id")]


def test_intermediate_stages_preserve_input_schema(outputs):
    for df in list(outputs.values())[:-1]:
        assert df.dtypes == outputs["input"].dtypes and preserves_input_columns(df)


def test_removes_only_low_quality_documents_and_duplicates(outputs):
    assert set(ids(outputs["input"])) - set(ids(outputs["quality_classifier"])) == {
        *JUNK,
        BLANK,
    }
    assert ids(outputs["near_dedup"]) == ids(outputs["pii"]) == [*CLEAN, PRIVATE, LONG]


def test_redacts_only_document_with_pii(outputs):
    (redacted,) = outputs["pii"].exceptAll(outputs["near_dedup"]).collect()
    assert redacted.text == f"{prose(999)} [EMAIL]" and redacted.n_chars == len(
        redacted.text
    )


def test_mixing_downsamples_dominant_source(outputs):
    before, after = (
        Counter(rows(outputs[name], "source")) for name in ("pii", "mixing")
    )
    assert (
        after["hot",] < 0.8 * before["hot",] and after["books",] >= before["books",] - 1
    )


def test_packing_output_matches_tokenized_mixture(outputs):
    expected = tokenized_pieces(outputs["mixing"])
    assert rows(outputs["packing"], *expected.columns) == rows(expected)


def test_full_run_matches_staged_output_and_survives_executor_loss(
    spark, corpus_dir, outputs
):
    result = corpus_pipeline.run(spark, corpus_dir)
    simulate_executor_loss(spark)
    assert rows(result) == rows(outputs["packing"])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
