"""Train a model on earlier months, evaluate it on the latest month and score every item.

Each job writes ``model``, ``scores`` and ``evaluation`` to its output directory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.dates import days_spent, usable_serial
from tallyard.models.category import CategoryModel, accuracy_by_category
from tallyard.models.duration import FEATURES, DurationModel, compute_prediction_errors
from tallyard.operators.enrichment import Taxonomy, with_plant_number
from tallyard.operators.work_items import get_current_items, is_open
from tallyard.rules import OTHER, TAXONOMY
from tallyard.storage.scratch import materialize
from tallyard.storage.tables import write_table

TRAIN = "train"
TEST = "test"


def suggest_categories(
    incidents: DataFrame, output: str, taxonomy: Taxonomy = TAXONOMY
) -> DataFrame:
    """Suggest a category for every current item. 'Other' items form the 'unlabelled' split."""
    split = _split_name(incidents, F.col("category") == OTHER, "unlabelled")
    items = materialize(
        get_current_items(incidents, taxonomy).select(
            "id", "category", split, "work_item_text"
        )
    )
    model = CategoryModel.train(_filter_split(items, TRAIN), f"{output}/model")
    scores = write_table(
        model.suggest(items).drop("work_item_text"), f"{output}/scores"
    )
    write_table(
        accuracy_by_category(_filter_split(scores, TEST)), f"{output}/evaluation"
    )
    return scores


def predict_days_spent(
    incidents: DataFrame, output: str, taxonomy: Taxonomy = TAXONOMY
) -> DataFrame:
    """Predict the days spent on every current item with a valid start date.

    Unfinished items form the 'open' split.
    """
    label = F.when(~is_open(), days_spent()).alias("days_spent")
    items = materialize(
        with_plant_number(get_current_items(incidents, taxonomy))
        .filter(usable_serial("start_date").isNotNull())
        .select("id", _split_name(incidents, is_open(), "open"), label, *FEATURES)
    )
    model = DurationModel.train(_filter_split(items, TRAIN), f"{output}/model")
    scores = write_table(model.predict(items), f"{output}/scores")
    write_table(
        compute_prediction_errors(
            _filter_split(items, TRAIN), _filter_split(scores, TEST)
        ),
        f"{output}/evaluation",
    )
    return scores.drop(*FEATURES)


def _split_name(
    incidents: DataFrame, is_unlabelled: Column, unlabelled_split: str
) -> Column:
    latest_month = incidents.agg(F.max("report_month")).scalar()
    return (
        F.when(is_unlabelled, unlabelled_split)
        .when(F.col("report_month") == latest_month, TEST)
        .otherwise(TRAIN)
        .alias("split_name")
    )


def _filter_split(items: DataFrame, split_name: str) -> DataFrame:
    return items.filter(F.col("split_name") == split_name)
