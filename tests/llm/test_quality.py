"""Tests for quality rules and the co-trained classifier: exact statistics and held-out accuracy."""

from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyard.llm import queries
from tallyard.llm.common.logistic import fit_logistic, fit_platt, sigmoid
from tallyard.llm.common.tables import sample_labelled_documents, read_table
from tallyard.llm.quality.cotraining import (
    CoTrainingSettings,
    classify_quality,
    cotrain,
    drop_low_quality,
)
from tallyard.llm.quality.rules import (
    STATISTIC_COLUMNS,
    apply_quality_rules,
    train_ngram_model,
)
from tallyard.llm.statements import TEXT_STATISTICS_SQL
from tallyard.runtime import small_table
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    junk,
    make_labels,
    preserves_input_columns,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, get_physical_plan, rows

METHODS = {
    "rules": (train_ngram_model, apply_quality_rules),
    "co-training": (cotrain, classify_quality),
}


@pytest.fixture(scope="module")
def models(spark):
    df = make_documents(spark, [*map(prose, range(120)), *map(junk, range(200, 260))])
    labels_df = make_labels(spark, "quality", [1] * 120 + [0] * 60)
    return {name: train(df, labels_df) for name, (train, _) in METHODS.items()}


def reference_text_statistics(text):
    encoded = (text or "").encode()
    words = [word.decode() for word in encoded.split()]
    lines = [line for line in encoded.split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@given(st.lists(st.text("aé#  \n\t ", max_size=120), min_size=60))
@example(
    [*EDGE_CASE_TEXTS, prose(1, 200_000), "a b c d e", "a b c d e", "f g a b c d e"]
)
def test_statistics_match_brute_force(spark, models, texts):
    result_df = apply_quality_rules(make_documents(spark, texts), models["rules"])
    actual = rows(result_df, "doc_id", *STATISTIC_COLUMNS)
    assert actual == [
        (doc_id, *reference_text_statistics(text)) for doc_id, text in enumerate(texts)
    ]


def test_base_rules_at_threshold_boundaries(spark, models):
    repeated_ngram = "v w x y z 0 v w x y z "
    texts = [
        prose(1, 9),
        prose(1, 10),
        repeated_ngram + prose(1, 39),
        repeated_ngram + prose(1, 38),
    ]
    result_df = apply_quality_rules(make_documents(spark, texts), models["rules"])
    assert rows(result_df, "doc_id", "base_failed") == list(
        enumerate([True, False, False, True])
    )
    assert (
        rows(result_df.filter("base_failed"), "kept", "grade")
        == [(False, "rejected")] * 2
    )


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").to_view("documents")
        expected = connection.sql(TEXT_STATISTICS_SQL).fetchall()
    result_df = queries.quality_rule_verdicts(spark, sample_dir)
    assert_rows_equal(
        result_df.select("doc_id", *STATISTIC_COLUMNS, "base_failed"), expected
    )


@pytest.mark.parametrize("name", METHODS)
def test_probabilities_are_accurate_and_calibrated_on_held_out_labels(
    spark, sample_dir, name
):
    train, predict = METHODS[name]
    df, labels_df = (
        read_table(spark, sample_dir, table_name)
        for table_name in ("documents", "labels")
    )
    scored_df = predict(df, train(df, labels_df.filter("doc_id % 3 > 0")))
    held_out_df = scored_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
    probabilities, labels = np.array(
        held_out_df.select("probability", "quality").collect()
    ).T
    assert ((probabilities >= 0.5) == labels).mean() >= 0.95
    assert ((probabilities - labels) ** 2).mean() < 0.4 * labels.var()
    assert "Exchange" not in get_physical_plan(scored_df)


@pytest.mark.parametrize("name", METHODS)
def test_keeps_prose_and_rejects_junk_and_blank_texts(spark, models, name):
    texts = [
        prose(900),
        prose(900),
        prose(901, 20_000),
        *map(junk, range(4)),
        None,
        "",
        " \n",
    ]
    df = with_conflicting_columns(
        make_documents(spark, texts), "kept", "scores", "measured", "probability"
    )
    df = df.withColumns({"source": F.lit(None).cast("string"), "lang": F.lit("xx")})
    result_df = METHODS[name][1](df, models[name])
    assert rows(result_df, "doc_id", "kept") == list(
        enumerate([True] * 3 + [False] * 7)
    )
    assert preserves_input_columns(result_df)


@pytest.mark.parametrize("name", METHODS)
@pytest.mark.parametrize(
    "marks, stays", [([], True), ([1, 1, None], True), ([0, 0], False)]
)
def test_insufficient_labels_yield_constant_prediction(spark, name, marks, stays):
    train, predict = METHODS[name]
    texts = [prose(0), prose(1), junk(0), junk(0)]
    df = with_conflicting_columns(make_documents(spark, texts, [0, 1, None, None]))
    model = train(df, make_labels(spark, "quality", marks))
    assert rows(predict(df, model), "kept") == [(stays,)] * 4


@pytest.mark.parametrize("name", METHODS)
def test_empty_input_returns_no_rows(spark, name):
    train, predict = METHODS[name]
    df = make_documents(spark, [])
    assert predict(df, train(df, make_labels(spark, "quality", [0, 1]))).collect() == []


def test_metadata_view_pseudo_labels_unlabelled_junk_type(spark):
    """Only symbol-heavy junk is labelled. Repetitive junk is unlabelled but has the same source."""
    texts = [*map(prose, range(100)), *(junk(4 * n) for n in range(100))]
    texts += [*map(prose, range(100, 300)), *(junk(4 * n + 3) for n in range(200))]
    sources = ["press"] * 100 + ["farm"] * 100 + ["press"] * 200 + ["farm"] * 200
    records = [(n, text, "en", sources[n], len(text)) for n, text in enumerate(texts)]
    df = small_table(spark, records, DOCUMENTS_SCHEMA)
    labels_df = make_labels(spark, "quality", [1] * 100 + [0] * 100)
    unseen_df = make_documents(spark, [junk(4_003), prose(4_000)])

    def predict_from_content(model):
        scored_rows = classify_quality(unseen_df, model).orderBy("doc_id").collect()
        return [row.content_probability >= 0.5 for row in scored_rows]

    cotrained_model = cotrain(df, labels_df, CoTrainingSettings(confidence=0.9))
    assert min(cotrained_model.pseudo_labels.values()) > 0
    assert predict_from_content(
        cotrain(df, labels_df, CoTrainingSettings(exchanges=0))
    ) == [True, True]
    assert predict_from_content(cotrained_model) == [False, True]


def test_drop_low_quality_returns_only_input_columns(spark, models):
    df = with_conflicting_columns(
        make_documents(spark, [prose(5), junk(5)]), "probability", "kept"
    )
    assert drop_low_quality(df, models["co-training"]).collect() == df.take(1)


def test_labelled_sample_respects_limit_and_ignores_invalid_labels(spark):
    df = make_documents(spark, "bacdef", [0, 0, 1, 2, 3, 4]).select("doc_id", "text")
    labels = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 0),
        (4, 7),
        (9, 1),
        (None, 1),
    ]
    labels = small_table(spark, labels, "doc_id bigint, quality int")
    assert rows(sample_labelled_documents(df, labels, "quality", 9)) == [
        (0, 1, "a"),
        (3, 0, "e"),
    ]
    assert sample_labelled_documents(df, labels, "quality", 1).count() == 1


def test_logistic_and_platt_fits_recover_known_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    margins = features @ [2.0, -1.0] + 0.5
    labels = (rng.random(len(margins)) < sigmoid(margins)).astype(int)
    model = fit_logistic(features, labels, ridge=1e-3)
    assert [*model.weights, model.bias] == pytest.approx([2.0, -1.0, 0.5], abs=0.08)
    assert fit_platt(4 * margins[:, None], labels).weights == pytest.approx(
        [0.25], abs=0.01
    )
