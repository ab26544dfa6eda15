"""Test models against simple baselines on held-out data, and with insufficient training data."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyard.models.category import CategoryModel
from tallyard.models.duration import DurationModel
from tallyard.models.segments import segment_plants
from tallyard.models.topics import assign_topics, describe_topics
from tallyard.models.volume import forecast_plant_volume
from tallyard.plans import training
from tallyard.queries import insights
from tallyard.runtime import small_table
from tests.support.compare import assert_rows_equal, rows, fetch_sql_rows
from tests.support.example import INCIDENT_ROWS
from tests.support.tables import make_incident, make_dataframe

MESSAGES_SCHEMA = "work_item_text string, category string"
TRAIN_TEST_SPLIT_SQL = (
    "if(report_month = (SELECT max(report_month) FROM incidents), 'test', 'train')"
)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def most_common_value(counts: Counter):
    return min(counts, key=lambda value: (-counts[value], value))


def test_category_accuracy_is_comparable_to_text_lookup_baseline(
    spark, data_dir, output
):
    items = fetch_sql_rows(
        f"SELECT id, category, if(category = 'Other', 'unlabelled', {TRAIN_TEST_SPLIT_SQL}),"
        " coalesce(work_item_text, '') FROM {{current_items}} ORDER BY id",
        data_dir,
    )
    scored = rows(insights.suggest_category(spark, data_dir, output))
    assert [row[:3] for row in scored] == [item[:3] for item in items]

    category_counts = Counter()
    counts_by_text = defaultdict(Counter)
    suggestion_by_text = {}
    for (_, category, split, text), (*_, suggestion, confidence) in zip(items, scored):
        assert (
            suggestion_by_text.setdefault(text, suggestion) == suggestion
            and 0 <= confidence <= 1
        )
        if split == "train":
            category_counts[category] += 1
            counts_by_text[text][category] += 1
    assert set(suggestion_by_text.values()) <= set(category_counts)
    held_out = [
        (text, category) for _, category, split, text in items if split == "test"
    ]
    model_correct = sum(
        suggestion_by_text[text] == category for text, category in held_out
    )
    baseline_correct = sum(
        most_common_value(counts_by_text[text] or category_counts) == category
        for text, category in held_out
    )
    assert model_correct >= baseline_correct - 0.03 * len(held_out)
    saved_metrics = rows(
        spark.read.parquet(f"{output}/evaluation"), "test_items", "accuracy"
    )
    assert sum(count * accuracy for count, accuracy in saved_metrics) == pytest.approx(
        model_correct
    )


def test_saved_category_model_classifies_unseen_text_by_tokens(spark, output):
    labelled = [
        ("price missing", "Pricing"),
        ("stock low", "Inventory"),
        (None, "Inventory"),
    ]
    CategoryModel.train(small_table(spark, labelled, MESSAGES_SCHEMA), output)
    unseen_df = small_table(
        spark, [("price wrong", None), ("no stock", None)], MESSAGES_SCHEMA
    )
    suggestions_df = CategoryModel.load(spark, output).suggest(unseen_df)
    expected = [("no stock", "Inventory"), ("price wrong", "Pricing")]
    assert rows(suggestions_df, "work_item_text", "suggested_category") == expected


def test_every_started_item_gets_a_finite_prediction(spark, odd_dir):
    items = fetch_sql_rows(
        f"SELECT id, if(days ISNULL, 'open', {TRAIN_TEST_SPLIT_SQL}), days"
        """ FROM (SELECT *, CASE WHEN {{usable end_date}} NOTNULL THEN {{whole_days}} END AS days
                  FROM {{current_items}} WHERE {{usable start_date}} NOTNULL)""",
        odd_dir,
    )
    scored = rows(insights.predict_days_spent(spark, odd_dir))
    assert_rows_equal([row[:3] for row in scored], items)
    assert all(0 <= predicted < math.inf for *_, predicted in scored)


def test_duration_model_beats_category_mean_baseline(spark, sample_dir, output):
    category_by_id = dict(
        fetch_sql_rows("SELECT id, category FROM {{current_items}}", sample_dir)
    )
    scored_pdf = insights.predict_days_spent(spark, sample_dir, output).toPandas()
    scored_pdf["category"] = scored_pdf["id"].map(category_by_id)
    category_means = (
        scored_pdf.query("split_name == 'train'")
        .groupby("category")["days_spent"]
        .mean()
    )
    test_pdf = scored_pdf.query("split_name == 'test'")
    model_rmse, baseline_rmse = (
        math.sqrt(((test_pdf["days_spent"] - predictions) ** 2).mean())
        for predictions in (
            test_pdf["predicted_days"],
            test_pdf["category"].map(category_means),
        )
    )
    assert model_rmse < baseline_rmse
    assert_rows_equal(
        spark.read.parquet(f"{output}/evaluation"),
        [(len(test_pdf), model_rmse, baseline_rmse)],
    )


@pytest.mark.parametrize("days", [0, 6])
def test_unseen_feature_levels_fall_back_to_global_mean(spark, output, days):
    schema = "category string, agent string, plant bigint, days_spent bigint"
    DurationModel.train(
        small_table(spark, [("X", "A", 1, days), ("Y", "B", 2, 0)], schema), output
    )
    unseen_df = small_table(spark, [("Z", None, 3, None)], schema)
    assert (
        DurationModel.load(spark, output).predict(unseen_df).first().predicted_days
        == days / 2
    )


def test_predictions_equal_category_means_when_other_features_are_noise(spark, output):
    items_df = spark.range(20_000).selectExpr(
        "id",
        "string(id % 3) AS category",
        "string(pmod(hash(id, 1), 60)) AS agent",
        "bigint(pmod(hash(id, 2), 400)) AS plant",
        "id % 3 + pmod(hash(id, 3), 17) AS days_spent",
    )
    predictions_df = DurationModel.train(items_df, output).predict(items_df)
    assert_rows_equal(
        predictions_df.select("category", "predicted_days").distinct(),
        items_df.groupBy("category").avg("days_spent"),
    )


def test_single_month_of_data_yields_null_predictions(spark, output):
    incidents_df = make_dataframe(spark, INCIDENT_ROWS)
    suggestions_df = training.suggest_categories(incidents_df, f"{output}/category")
    assert (
        rows(suggestions_df, "suggested_category", "confidence") == [(None, None)] * 15
    )
    predictions_df = training.predict_days_spent(incidents_df, f"{output}/duration")
    assert rows(predictions_df, "predicted_days") == [(None,)] * 15


def test_k_means_segments_are_converged_and_deterministic(spark, data_dir):
    counts_by_plant = defaultdict(Counter)
    counts_sql = (
        "SELECT plant, category, count(*) FROM {{cleaned_rows}} WHERE plant NOTNULL"
    )
    for plant, category, count in fetch_sql_rows(
        f"{counts_sql} GROUP BY ALL", data_dir
    ):
        counts_by_plant[plant][category] = count
    actual = rows(insights.plant_segments(spark, data_dir))
    expected = [
        (plant, counts.total(), most_common_value(counts))
        for plant, counts in sorted(counts_by_plant.items())
    ]
    assert [row[:3] for row in actual] == expected

    categories = sorted(set().union(*counts_by_plant.values()))
    profiles = np.array(
        [
            [counts_by_plant[row[0]][name] / row[1] for name in categories]
            for row in actual
        ]
    )
    segments = np.array([row[3] for row in actual])
    assert list(dict.fromkeys(segments)) == [1, 2, 3, 4, 5]
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(1, 6)]
    )
    min_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2).min(axis=1)
    assert [row[4] for row in actual] == pytest.approx(min_distances, abs=1e-6)
    assert_rows_equal(insights.plant_segments(spark, data_dir), actual)


def test_one_segment_per_profile_when_fewer_profiles_than_clusters(spark):
    pairs = [("3", "X"), ("2", "Y"), ("1", "X"), ("01", "X"), ("none", "Z")]
    segments_df = segment_plants(
        small_table(spark, pairs, "plant string, category string")
    )
    assert rows(segments_df) == [
        (1, 2, "X", 1, 0.0),
        (2, 1, "Y", 2, 0.0),
        (3, 1, "X", 1, 0.0),
    ]


def test_forecast_error_is_comparable_to_recent_mean_baseline(spark, data_dir):
    item_starts = fetch_sql_rows(
        """SELECT plant, {{serial_date start_date}} AS day, id FROM {{cleaned_rows}}
           WHERE id NOTNULL AND plant NOTNULL AND day NOTNULL""",
        data_dir,
    )
    weekly_items = {
        (plant, day - timedelta(day.weekday()), item_id)
        for plant, day, item_id in item_starts
    }
    actual_counts = Counter(
        (plant, week_start) for plant, week_start, _ in weekly_items
    )
    end_exclusive = max(day for _, day, _ in item_starts) + timedelta(1)
    weeks = [
        end_exclusive + timedelta(7 * week - end_exclusive.weekday())
        for week in range(-12, 4)
    ]
    baseline_weeks = weeks[:8]
    test_weeks = weeks[8:12]

    forecasts = rows(insights.forecast_plant_volume(spark, data_dir))
    assert [row[:3] for row in forecasts] == [
        (plant, week, actual_counts[plant, week] if week in test_weeks else None)
        for plant in sorted({plant for plant, _ in actual_counts})
        for week in weeks[8:]
    ]
    assert all(0 <= forecast < math.inf for *_, forecast in forecasts)
    held_out = [row for row in forecasts if row[1] in test_weeks]
    total_abs_error = sum(abs(actual - forecast) for *_, actual, forecast in held_out)
    baseline_means = {
        plant: sum(actual_counts[plant, week] for week in baseline_weeks) / 8
        for plant, *_ in held_out
    }
    assert total_abs_error <= 1.1 * sum(
        abs(actual - baseline_means[plant]) for plant, _, actual, _ in held_out
    )


def test_forecast_has_no_leakage_from_test_weeks(spark):
    sunday_serial = 45900
    steady_rows = [
        make_incident(id=week, plant="1", start_date=sunday_serial - 7.0 * week)
        for week in range(12)
    ]
    spike_rows = [
        make_incident(id=100 + n, plant="1", start_date=float(sunday_serial))
        for n in range(8)
    ]
    forecasts = rows(
        forecast_plant_volume(make_dataframe(spark, steady_rows + spike_rows))
    )
    assert [row[2:] for row in forecasts] == [(1, 1.0)] * 3 + [(9, 1.0)] + [
        (None, 2.0)
    ] * 4


@pytest.mark.parametrize(
    "before, after",
    [
        ((100, 20, 60), (20, 100, 60)),
        ((100, 80, 60), (0, 80, 60)),
        ((0, 80, 60), (100, 80, 60)),
    ],
    ids=["level shift", "closed plant", "new plant"],
)
def test_forecast_adapts_to_level_shift(spark, before, after):
    sunday_serial = 45900
    levels = np.array([before] * 30 + [after] * 14)
    weekly_counts = levels + np.random.default_rng(0).integers(-4, 5, levels.shape) * (
        levels > 0
    )
    incidents = [
        make_incident(
            id=item_id, plant=str(plant), start_date=sunday_serial + 7.0 * week
        )
        for (week, plant), count in np.ndenumerate(weekly_counts)
        for item_id in range(count)
    ]
    held_out = (
        forecast_plant_volume(make_dataframe(spark, incidents)).dropna().collect()
    )
    total_abs_error = sum(
        abs(row.actual_items - row.forecast_items) for row in held_out
    )
    assert (
        total_abs_error
        <= 1.1 * abs(weekly_counts[-4:] - weekly_counts[-12:-4].mean(axis=0)).sum()
    )


def test_topic_model_warns_only_when_not_converged(spark, caplog):
    messages = [
        (" ".join(words), "Other")
        for words in combinations("aa bb cc dd ee ff".split(), 3)
    ]
    assign_topics(small_table(spark, messages, MESSAGES_SCHEMA), topics=3)
    assert "had not settled" not in caplog.text
    assign_topics(
        small_table(spark, messages, MESSAGES_SCHEMA), topics=3, max_iterations=1
    )
    assert "had not settled" in caplog.text


def test_topic_model_recovers_synthetic_topics(spark):
    vocabularies = {
        "Pricing": "price rate surcharge tax fee",
        "Other": "gate barge rail truck route",
    }
    messages = [
        ("the " + " ".join(words), category)
        for category, vocabulary in vocabularies.items()
        for words in combinations(vocabulary.split(), 4)
    ]
    tokenless_messages = [("is the", "Other"), ("", "Other"), (None, "Other")]
    assigned_df = assign_topics(
        small_table(spark, messages * 3 + tokenless_messages, MESSAGES_SCHEMA), topics=2
    )
    assert rows(assigned_df.where(F.col("topic").isNull()), "issue") == [("is the",)]
    topics = describe_topics(assigned_df).collect()
    assert {topic.main_category for topic in topics} == set(vocabularies)
    for topic in topics:
        assert set(topic.top_words.split()) == set(
            vocabularies[topic.main_category].split()
        )
        assert (topic.row_count, topic.other_share) == (
            15,
            topic.main_category == "Other",
        )


def test_topic_purity_beats_majority_class_baseline(spark, sample_dir):
    topics = insights.issue_topics(spark, sample_dir).collect()
    total = sum(topic.row_count for topic in topics)
    counts_sql = "SELECT count(*) FROM {{cleaned_rows}} WHERE work_item_text <> '' GROUP BY category"
    category_sizes = [size for (size,) in fetch_sql_rows(counts_sql, sample_dir)]
    assert total == pytest.approx(sum(category_sizes), rel=0.01)
    assert sum(topic.row_count * topic.main_share for topic in topics) > 1.5 * max(
        category_sizes
    )


@pytest.mark.parametrize(
    "query",
    [
        insights.suggest_category,
        insights.predict_days_spent,
        insights.plant_segments,
        insights.forecast_plant_volume,
        insights.issue_topics,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == []
