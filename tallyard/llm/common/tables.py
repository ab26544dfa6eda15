"""Read tables from a corpus directory and take bounded samples of labelled documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.schema import require_columns

# Required columns for each table. Extra columns are passed through.
REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id",),
    "embeddings": ("vec_id", "embedding"),
    "pages": ("page_id", "url"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from a corpus directory and validate its required columns."""
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    require_columns(df, REQUIRED_COLUMNS[table_name], table_name)
    return df


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash, with a 0/1 ``label`` column.

    Labels that are null, conflicting or have no matching document are ignored. Documents that share
    an id are deduplicated to the minimum row. Only the sampled ids are broadcast, and only their
    documents are shuffled.
    """
    label_value = F.col(label_col).cast("int")
    sampled_labels_df = (
        labels.filter(label_value.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_value).alias("label"), F.max(label_value).alias("highest"))
        .filter("label = highest")
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("doc_id", "label")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    content = F.struct(*(name for name in documents.columns if name != "doc_id"))
    return (
        documents.join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(content).alias("content"))
        .select("doc_id", "label", "content.*")
    )
