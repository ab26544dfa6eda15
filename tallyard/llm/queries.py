"""Predefined queries, each applying one operator to a full table in a corpus directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.llm.common.tables import read_table
from tallyard.llm.dedup.minhash import find_near_duplicates
from tallyard.llm.dedup.sketches import MinHash
from tallyard.llm.mixing import Mixture, mix_sources
from tallyard.llm.neighbours.search import find_nearest_neighbours
from tallyard.llm.packing.pieces import tokenize_into_pieces
from tallyard.llm.packing.sequences import pack_pieces
from tallyard.llm.pii.detection import PiiDetector, format_spans
from tallyard.llm.pii.mentions import BASE_KINDS
from tallyard.llm.quality.cotraining import classify_quality, cotrain
from tallyard.llm.quality.rules import apply_quality_rules, train_ngram_model
from tallyard.llm.toxicity.scoring import score_toxicity, train_toxicity

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def tokenized_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None, **options
) -> DataFrame:
    """Run ``tokenize_into_pieces`` with ``TOKENIZER_FILE``.

    The file is loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_into_pieces(
        documents, path, END_OF_DOCUMENT_ID, by_word=True, **options
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in packed 2,048-token sequences, and its token ids' CRC-32."""
    pieces = tokenized_pieces(read_table(spark, data_dir, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's slot in a tempered mixture that downweights large sources."""
    documents = read_table(spark, data_dir, "documents")
    keys = documents.select("doc_id", "source", F.xxhash64("text").alias("digest"))
    return mix_sources(
        keys, Mixture.tempered(keys), identity=["doc_id", "digest"]
    ).drop("digest")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and its quality rule and n-gram model results."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_ngram_model(documents, read_table(spark, data_dir, "labels"))
    return apply_quality_rules(documents, model).drop("text")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by base kind, a digest of its base spans, and all spans."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    annotated = PiiDetector(documents).marked()
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return annotated.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all rows for the top 20 inner products of each vector whose id is a multiple of 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-view and blended quality probabilities and its ``kept`` flag."""
    documents = read_table(spark, data_dir, "documents")
    model = cotrain(documents, read_table(spark, data_dir, "labels"))
    return classify_quality(documents, model).select(
        "doc_id", "content_probability", "metadata_probability", "probability", "kept"
    )


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component (4-word shingles, Jaccard threshold 0.8)."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score. The 20% flagged ``held_out`` is not used in training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "n_clauses"
    )
