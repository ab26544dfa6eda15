"""Predict a work item's category from its message text.

Most messages repeat a known text, so that text's historical label counts are the strongest signal.
Naive Bayes probabilities over the words are added with the weight of a single item, so they break
ties and act as the fallback for unseen texts.
"""

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.runtime import collect_distinct_labels
from tallyard.storage.scratch import materialize
from tallyard.storage.tables import read_table, write_table

_NUM_WORD_FEATURES = 1 << 15
_TEXT_COUNTS_SCHEMA = "wording string, category string, items bigint"


@dataclass(frozen=True)
class CategoryModel:
    """Item counts per text and category, plus a Naive Bayes model over the sorted categories."""

    wordings: DataFrame
    categories: list[str]
    word_model: NaiveBayesModel | None

    @classmethod
    def train(cls, labelled_df: DataFrame, path: str) -> "CategoryModel":
        """Train on rows with normalised text and a category, then save to ``path`` and reload."""
        counts_df = labelled_df.groupBy(_item_text(), "category").agg(
            F.count("*").alias("items")
        )
        text_counts_df = write_table(counts_df, f"{path}/wordings")
        if categories := collect_distinct_labels(text_counts_df, "category"):
            label = F.array_position(F.lit(categories), F.col("category")) - 1.0
            training_df = _with_features(text_counts_df).withColumn("label", label)
            word_model = NaiveBayes(weightCol="items", smoothing=0.1).fit(training_df)
            word_model.write().overwrite().save(f"{path}/word_model")
        return cls.load(labelled_df.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryModel":
        """Load the model saved at ``path``."""
        text_counts_df = read_table(spark, f"{path}/wordings", _TEXT_COUNTS_SCHEMA)
        categories = collect_distinct_labels(text_counts_df, "category")
        word_model = NaiveBayesModel.load(f"{path}/word_model") if categories else None
        return cls(text_counts_df, categories, word_model)

    def suggest(self, items_df: DataFrame) -> DataFrame:
        """Add ``suggested_category`` and ``confidence``, both null if there was no training data."""
        if self.word_model is None:
            null_col = F.lit(None)
            return items_df.withColumns(
                {
                    "suggested_category": null_col.cast("string"),
                    "confidence": null_col.cast("double"),
                }
            )
        items_with_text_df = items_df.select("*", _item_text())
        suggestions_df = materialize(self._score(items_with_text_df.select("wording")))
        return items_with_text_df.join(suggestions_df, "wording").drop("wording")

    def _score(self, texts_df: DataFrame) -> DataFrame:
        """Return the top-scoring category for each distinct text in the input or training data."""
        category_counts = [
            F.sum(F.when(F.col("category") == category, F.col("items")).otherwise(0))
            for category in self.categories
        ]
        label_counts_df = (
            texts_df.unionByName(self.wordings, allowMissingColumns=True)
            .groupBy("wording")
            .agg(
                F.array(*category_counts).alias("seen"),
                F.coalesce(F.sum("items"), F.lit(0)).alias("items"),
            )
        )
        # Round the probabilities so floating-point noise cannot change tie-breaking between runs.
        probabilities = vector_to_array(F.col("probability"))
        votes = F.zip_with(
            "seen",
            probabilities,
            lambda count, probability: count + F.round(probability, 9),
        )
        max_votes = F.array_max("votes")
        top_category = F.element_at(
            F.lit(self.categories), F.array_position("votes", max_votes).cast("int")
        )
        return (
            self.word_model.transform(_with_features(label_counts_df))
            .withColumn("votes", votes)
            .select(
                "wording",
                top_category.alias("suggested_category"),
                (max_votes / (F.col("items") + 1)).alias("confidence"),
            )
        )


def accuracy_by_category(scored_df: DataFrame) -> DataFrame:
    """Return the number of scored items and the prediction accuracy for each category."""
    is_correct = F.col("suggested_category").eqNullSafe(F.col("category"))
    return scored_df.groupBy("category").agg(
        F.count("*").alias("test_items"),
        F.avg(is_correct.cast("int")).alias("accuracy"),
    )


def _item_text() -> Column:
    return F.coalesce("work_item_text", F.lit("")).alias("wording")


def _with_features(texts_df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=_NUM_WORD_FEATURES, binary=True, inputCol="words"
    )
    return hashing_tf.setOutputCol("features").transform(
        texts_df.withColumn("words", F.split("wording", " "))
    )
