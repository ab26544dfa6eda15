"""Discover topics in the messages as candidates for new categories.

Messages are short and cover one subject, so each is assigned a single topic by running spherical
k-means on bag-of-words vectors.
"""

import logging

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators.grouped import most_frequent, top_k_per_group
from tallyard.operators.issues import count_issues
from tallyard.rules import OTHER
from tallyard.storage.scratch import materialize

log = logging.getLogger(__name__)

_LANGUAGES = ("english", "spanish", "french")
_NUM_WORD_FEATURES = 1 << 13


def assign_topics(
    cleaned_df: DataFrame,
    topics: int = 24,
    seed: int = 1,
    tolerance: float = 1e-4,
    max_iterations: int = 1_000,
) -> DataFrame:
    """Return each category's distinct ``issue`` texts with ``row_count``, ``words`` and ``topic``.

    Each text is weighted by the square root of its row count, so that high-volume system messages
    do not dominate free-text notes. Texts containing only stop words get a null topic.

    The fit converges when no centroid moves by more than ``tolerance`` in cosine distance.
    ``max_iterations`` only guards against non-convergence, and reaching it logs a warning.
    """
    texts_df = materialize(_with_content_words(count_issues(cleaned_df, "category")))
    has_words = F.size("words") > 0
    empty_texts_df = texts_df.filter(~has_words).withColumn(
        "topic", F.lit(None).cast("int")
    )
    training_df = texts_df.filter(has_words).withColumn("weight", F.sqrt("row_count"))
    if training_df.isEmpty():
        return empty_texts_df
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_NUM_WORD_FEATURES
    )
    kmeans = KMeans(k=topics, seed=seed, distanceMeasure="cosine", weightCol="weight")
    kmeans.setParams(tol=tolerance, maxIter=max_iterations)
    model = Pipeline(stages=[hashing_tf, kmeans]).fit(training_df)
    if model.stages[-1].summary.numIter >= max_iterations:
        log.warning("the topics had not settled after %d iterations", max_iterations)
    clustered_df = model.transform(training_df)
    topic = (F.col("prediction") + 1).alias("topic")
    return materialize(
        clustered_df.select(*texts_df.columns, topic).union(empty_texts_df)
    )


def describe_topics(assignments_df: DataFrame, n_top_words: int = 6) -> DataFrame:
    """Summarise each topic: most frequent words and text, row count and current categorisation.

    A high ``other_share`` indicates a topic missing from the taxonomy. Several topics with the same
    ``main_category`` suggest subcategories.
    """
    texts_df = assignments_df.filter(F.col("topic").isNotNull())
    word_counts_df = (
        texts_df.withColumn("word", F.explode("words"))
        .groupBy("topic", "word")
        .agg(F.sum("row_count").alias("rows"))
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    top_words_df = (
        top_k_per_group(
            word_counts_df, ["topic"], [F.desc("rows"), "word"], n_top_words
        )
        .groupBy("topic")
        .agg(F.array_join(ranked_words, " ").alias("top_words"))
    )
    category_counts_df = texts_df.groupBy("topic", "category").agg(
        F.sum("row_count").alias("rows"),
        most_frequent("issue", "row_count").alias("example"),
    )
    main_category = most_frequent("category", "rows")
    total_rows = F.sum("rows")
    other_rows = F.sum(F.when(F.col("category") == OTHER, F.col("rows")).otherwise(0))
    topic_stats_df = category_counts_df.groupBy("topic").agg(
        F.min("example")["value"].alias("example_issue"),
        total_rows.alias("row_count"),
        main_category["value"].alias("main_category"),
        (main_category["rows"] / total_rows).alias("main_share"),
        (other_rows / total_rows).alias("other_share"),
    )
    return top_words_df.join(topic_stats_df, "topic")


def _with_content_words(texts_df: DataFrame) -> DataFrame:
    """Add each issue's distinct ``words``, removing stop words in the languages the branches use."""
    stop_words = [
        word
        for language in _LANGUAGES
        for word in StopWordsRemover.loadDefaultStopWords(language)
    ]
    remover = StopWordsRemover(
        inputCol="all_words", outputCol="words", stopWords=stop_words
    )
    tokenized_df = texts_df.withColumn(
        "all_words", F.array_distinct(F.split("issue", " "))
    )
    return remover.setCaseSensitive(True).transform(tokenized_df).drop("all_words")
