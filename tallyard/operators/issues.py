"""Rank issue texts and fuzzy-match rare variants to common ones. Expects normalised text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions import with_pushdown_barrier
from tallyard.operators.ordering import with_running_total
from tallyard.storage.scratch import materialize


def count_issues(cleaned: DataFrame, *by: str) -> DataFrame:
    """Compute ``row_count`` per group and non-empty ``issue`` text."""
    counts = cleaned.groupBy(*by, F.col("work_item_text").alias("issue")).agg(
        F.count_if(F.col("work_item_text") != "").alias("row_count")
    )
    # A filter on the text itself would be pushed down to the scan and normalise every row twice.
    return counts.filter(F.col("row_count") > 0)


def build_issue_pareto(detail: DataFrame, leading_percent: int = 80) -> DataFrame:
    """Rank each category's issues and flag those accounting for ``leading_percent`` of its rows.

    The issue that crosses the threshold is also flagged.
    """
    ranked = with_running_total(
        count_issues(detail, "category"),
        ["category"],
        [F.desc("row_count"), "issue"],
        "row_count",
    )
    running_total = F.col("running_total")
    group_total = F.col("group_total")
    return ranked.select(
        "category",
        "issue",
        "row_count",
        "place",
        (running_total / group_total).alias("cumulative_share"),
        (
            (running_total - F.col("row_count")) * 100 < group_total * leading_percent
        ).alias("is_leading"),
    )


def find_issue_variants(
    cleaned: DataFrame, max_common_texts: int = 500, min_similarity: float = 0.7
) -> DataFrame:
    """Return all (rare, common) text pairs with trigram Jaccard similarity >= ``min_similarity``.

    A text is common if it appears in at least ``1 / max_common_texts`` of the rows, which bounds
    the number of common texts. Rare texts are joined to an inverted trigram index of the common
    ones and are never compared with each other.
    """
    issue_counts = count_issues(cleaned).withColumn(
        "text_no", F.monotonically_increasing_id()
    )
    texts = materialize(issue_counts).filter(F.length("issue") >= 3)
    is_common = (
        F.col("row_count") * max_common_texts >= texts.agg(F.sum("row_count")).scalar()
    )
    common = materialize(texts.filter(is_common))
    rare = texts.filter(~is_common)

    sizes = (F.col("variant_size"), F.col("issue_size"))
    intersection_size = F.count("*")
    pairs = (
        _explode_trigrams(rare, "variant")
        .join(_explode_trigrams(common, "issue"), "trigram")
        .filter(F.least(*sizes) / F.greatest(*sizes) >= min_similarity)
        .groupBy("variant_no", "issue_no", *sizes)
        .agg(
            (intersection_size / (sizes[0] + sizes[1] - intersection_size)).alias(
                "similarity"
            )
        )
        .filter(F.col("similarity") >= min_similarity)
    )
    return (
        pairs.join(rare.toDF("variant", "variant_rows", "variant_no"), "variant_no")
        .join(common.toDF("issue", "issue_rows", "issue_no"), "issue_no")
        .select("variant", "issue", "similarity", "variant_rows", "issue_rows")
    )


def _explode_trigrams(texts: DataFrame, prefix: str) -> DataFrame:
    """Explode each text into its distinct trigrams, with the text's id and trigram count."""
    trigrams = F.array_distinct(F.regexp_extract_all("issue", F.lit("(?=(...))"), 1))
    return texts.withColumn("trigrams", with_pushdown_barrier(trigrams)).select(
        F.col("text_no").alias(f"{prefix}_no"),
        F.size("trigrams").alias(f"{prefix}_size"),
        F.explode("trigrams").alias("trigram"),
    )
