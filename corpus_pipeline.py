"""Five-stage pipeline that turns raw documents into packed training data.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. Its
output is written to Parquet and read back as the next stage's ``docs``, so losing an executor
recomputes at most part of one stage. All stages except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyard.llm.common.tables import read_table
from tallyard.llm.dedup.minhash import drop_near_duplicates
from tallyard.llm.mixing import Mixture, interleave
from tallyard.llm.packing.sequences import pack_pieces
from tallyard.llm.pii.detection import PiiDetector
from tallyard.llm.quality.cotraining import cotrain, drop_low_quality
from tallyard.llm.queries import tokenized_pieces
from tallyard.runtime import configured
from tallyard.storage.scratch import Workspace, materialize

# In a long job the executor JVM grows to its memory limit, leaving little for Python workers.
# Use small Arrow batches and a smaller tokenizer cache to compensate. Neither affects the results.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}
WORD_CACHE_SIZE = 60_000


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier co-trained on the corpus and its labels."""
    with configured(spark, SMALL_ARROW_BATCH_CONF):
        return drop_low_quality(
            docs, cotrain(docs, read_table(spark, sf_dir, "labels"))
        )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (5-word shingles, similarity 0.8)."""
    with configured(spark, SMALL_ARROW_BATCH_CONF):
        return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders. No documents are dropped."""
    with configured(spark, SMALL_ARROW_BATCH_CONF):
        return PiiDetector(docs).redacted()


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave sources at temperature 2, downsampling those that exceed their target weight."""
    return interleave(docs, Mixture.tempered(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its ids and position in a 2,048-token sequence."""
    with configured(spark, SMALL_ARROW_BATCH_CONF):
        return pack_pieces(tokenized_pieces(docs, remembered_words=WORD_CACHE_SIZE))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_per_group),
    ("pii", redact_personal_data),
    ("mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, writing each stage's output to the checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with Workspace() as workspace:
        for _, stage in cleaning_stages:
            previous_docs, docs = docs, workspace.store(stage(spark, docs, sf_dir))
            workspace.release(previous_docs)
        return materialize(last_stage(spark, docs, sf_dir))
