"""Document quality classification using co-training (Blum and Mitchell, 1998).

One classifier uses text features and the other uses page metadata. In each round, both score the
whole corpus, and a sample of each one's high-confidence predictions is added to the other's
training set as pseudo-labels. Held-out labelled rows are used to calibrate both classifiers and to
fit their blend weights, so an uninformative view contributes little to the final score.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.common.logistic import (
    LinearModel,
    select_calibration_rows,
    fit_calibrated,
    fit_platt,
    sigmoid,
)
from tallyard.llm.common.rows import (
    PASSTHROUGH_COLUMN,
    pack_passthrough_columns,
    unpack_passthrough_columns,
)
from tallyard.llm.common.tables import sample_labelled_documents
from tallyard.llm.quality.views import (
    content_matrix,
    content_view,
    metadata_matrix,
    metadata_view,
    packed_content,
)
from tallyard.storage.scratch import Workspace

_MATRIX_BUILDERS = {"content": content_matrix, "metadata": metadata_matrix}
_RIDGE_PENALTIES = {"content": 0.02, "metadata": 5.0}
_SAMPLING_HASH_RANGE = 1 << 53


@dataclass(frozen=True)
class CoTrainingSettings:
    """Co-training hyperparameters.

    ``labelled_rows`` caps the labelled sample size, and ``exchanges`` is the number of rounds. In
    each round, a view pseudo-labels about ``pseudo_labels`` documents for the other view. They are
    sampled in the class ratio of the labelled rows from all predictions with a class probability
    of at least ``confidence``. ``pseudo_weight`` is their sample weight relative to a true label.
    """

    labelled_rows: int = 10_000
    exchanges: int = 3
    pseudo_labels: int = 1_000
    confidence: float = 0.95
    pseudo_weight: float = 0.2


@dataclass(frozen=True)
class TwoViewModel:
    """A calibrated classifier per view, their blend, and each view's received pseudo-label count."""

    views: dict[str, LinearModel]
    blend: LinearModel
    pseudo_labels: dict[str, int]


def cotrain(
    documents: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> TwoViewModel:
    """Fit both views on ``labels.quality`` (1 or 0) and on each other's pseudo-labels.

    The texts are read once; co-training rounds scan only the materialised features. If the labels
    contain a single class, the model always predicts that class. With no labels, it predicts a
    probability of 0.5.
    """
    with Workspace() as workspace:
        features = workspace.store(
            documents.select(
                "doc_id",
                content_view().alias("content"),
                metadata_view(documents).alias("metadata"),
            )
        )
        labelled = workspace.store(
            sample_labelled_documents(
                features, labels, "quality", settings.labelled_rows
            )
        )
        unlabelled = features.join(
            F.broadcast(labelled.select("doc_id")), "doc_id", "left_anti"
        )
        examples = _collect_examples(labelled.withColumn("teacher", F.lit("labels")))
        model = _fit_two_view_model(examples, settings)
        positive_rate = pc.mean(examples["label"]).as_py() or 0.0
        for round_index in range(settings.exchanges if 0 < positive_rate < 1 else 0):
            predictions = _select_confident_predictions(
                unlabelled, model, settings.confidence
            )
            pseudo_labelled = _sample_pseudo_labels(
                predictions, settings.pseudo_labels, positive_rate, round_index
            )
            examples = pa.concat_tables(
                [
                    examples,
                    _exclude_seen_examples(
                        _collect_examples(pseudo_labelled), examples
                    ),
                ]
            )
            model = _fit_two_view_model(examples, settings)
        return model


def classify_quality(
    documents: DataFrame, model: TwoViewModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``content_probability``, ``metadata_probability``, ``probability`` and ``kept``.

    Runs in a single pass with no shuffle. A document is kept if its blended probability is at
    least ``threshold``. Null, empty or blank texts have probability 0. Long texts are not
    truncated, null metadata is treated as its own category, and duplicate rows are scored
    independently. Output columns overwrite input columns of the same name. Empty input returns an
    empty DataFrame.
    """
    probability = F.col("probability")
    output_columns = {
        f"{view}_probability": F.col("scores")[view] for view in _MATRIX_BUILDERS
    }
    output_columns |= {"probability": probability, "kept": probability >= threshold}
    return unpack_passthrough_columns(
        _score_documents(documents, model), output_columns
    )


def drop_low_quality(
    documents: DataFrame, model: TwoViewModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that ``classify_quality`` keeps, with only their input columns."""
    return unpack_passthrough_columns(
        _score_documents(documents, model).filter(F.col("probability") >= threshold), {}
    )


def _score_documents(documents: DataFrame, model: TwoViewModel) -> DataFrame:
    scores = _build_scoring_udf(model, from_text=True)("text", metadata_view(documents))
    rows = pack_passthrough_columns(documents, scores=scores)
    has_words = F.col(PASSTHROUGH_COLUMN)["text"].rlike(r"\S")
    return rows.withColumn(
        "probability", F.when(has_words, F.col("scores.blend")).otherwise(0.0)
    )


def _fit_two_view_model(
    examples: pa.Table, settings: CoTrainingSettings
) -> TwoViewModel:
    teachers = examples["teacher"].to_numpy()
    labels = examples["label"].to_numpy()
    is_labelled = teachers == "labels"
    weights = np.full(len(examples), settings.pseudo_weight)
    weights[is_labelled] = 1.0 - select_calibration_rows(labels[is_labelled])
    is_held_out = weights == 0
    view_models = {}
    margins = []
    pseudo_label_counts = {}
    for view, build_matrix in _MATRIX_BUILDERS.items():
        features = build_matrix(examples[view])
        is_eligible = teachers != view
        view_models[view] = fit_calibrated(
            features[is_eligible],
            labels[is_eligible],
            _RIDGE_PENALTIES[view],
            weights[is_eligible],
        )
        margins.append(view_models[view].margins(features[is_held_out]))
        pseudo_label_counts[view] = int((is_eligible & ~is_labelled).sum())
    blend = fit_platt(np.column_stack(margins), labels[is_held_out], ridge=0.1)
    return TwoViewModel(view_models, blend, pseudo_label_counts)


def _build_scoring_udf(model: TwoViewModel, from_text: bool) -> Callable[..., Column]:
    """Build a UDF that scores both views and their blend.

    With ``from_text``, it takes raw text and extracts content features in the same Python worker.
    """

    def score(content: pa.Array, buckets: pa.Array) -> pa.Array:
        packed = packed_content(content) if from_text else content
        margins = [
            model.views["content"].margins(content_matrix(packed)),
            model.views["metadata"].margins(metadata_matrix(buckets)),
        ]
        margins.append(model.blend.margins(np.column_stack(margins)))
        return pa.StructArray.from_arrays(
            list(map(sigmoid, margins)), [*model.views, "blend"]
        )

    return F.arrow_udf(score, "struct<content:double,metadata:double,blend:double>")


def _select_confident_predictions(
    unlabelled: DataFrame, model: TwoViewModel, confidence: float
) -> DataFrame:
    """Return a row per document and view (``teacher``) whose ``label`` meets ``confidence``."""
    view_predictions = (
        F.struct(
            F.lit(view).alias("teacher"), F.col("scores")[view].alias("probability")
        )
        for view in _MATRIX_BUILDERS
    )
    probability = F.col("probability")
    return (
        unlabelled.withColumn(
            "scores", _build_scoring_udf(model, from_text=False)("content", "metadata")
        )
        .select(*unlabelled.columns, F.inline(F.array(*view_predictions)))
        .filter(F.greatest(probability, 1 - probability) >= confidence)
        .withColumn("label", (probability >= 0.5).cast("int"))
    )


def _sample_pseudo_labels(
    predictions: DataFrame, sample_size: int, positive_rate: float, seed: int
) -> DataFrame:
    """Sample about ``sample_size`` rows per teacher, stratified by label, hashing to avoid a sort."""
    sampling_rate = F.lit(0.0)
    for teacher, label, stratum_size in (
        predictions.groupBy("teacher", "label").count().collect()
    ):
        quota = sample_size * (positive_rate if label else 1 - positive_rate)
        in_stratum = (F.col("teacher") == teacher) & (F.col("label") == label)
        sampling_rate = F.when(in_stratum, quota / stratum_size).otherwise(
            sampling_rate
        )
    row_hash = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id", "content", "metadata"), _SAMPLING_HASH_RANGE
    )
    return (
        predictions.filter(row_hash < sampling_rate * _SAMPLING_HASH_RANGE)
        .drop("probability")
        .distinct()
    )


def _collect_examples(examples: DataFrame) -> pa.Table:
    key = F.xxhash64("teacher", "doc_id", "content", "metadata").alias("key")
    collected = (
        examples.select(key, "teacher", "label", *_MATRIX_BUILDERS)
        .toArrow()
        .sort_by("key")
    )
    return pa.table(collected.columns, collected.column_names)


def _exclude_seen_examples(candidates: pa.Table, seen_examples: pa.Table) -> pa.Table:
    return candidates.filter(
        ~np.isin(candidates["key"].to_numpy(), seen_examples["key"].to_numpy())
    )
