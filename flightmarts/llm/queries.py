"""Queries that run the corpus operators with production parameters on the tables in a folder.

Each returns one compact row per document, page or piece, with large outputs replaced by digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmarts.llm import toxicity
from flightmarts.llm.corpus import read_table
from flightmarts.llm.decontamination import find_contamination
from flightmarts.llm.jaccard_join import jaccard_components
from flightmarts.llm.lm_scoring import LanguageModel
from flightmarts.llm.minhash import near_duplicate_classes
from flightmarts.llm.packing import pack_documents
from flightmarts.llm.pii import PiiDetector
from flightmarts.llm.pii_labelers import BASE_KINDS
from flightmarts.llm.substring_dedup import remove_duplicate_substrings
from flightmarts.llm.token_shards import TokenShards
from flightmarts.llm.tokenizing import Encoding
from flightmarts.llm.url_filter import ALLOW, BLOCK, classify_urls
from flightmarts.operators.conform import create_small_df
from flightmarts.storage.scratch import new_scratch_path

URL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]

# The labels are binary, so higher grades use thresholds: three distinct insults for grade 2 and
# six for grade 3.
TOXICITY_SETTINGS = toxicity.Settings(marker_steps=(3, 6))

FOLDS, HELD_OUT_FOLD = 5, 1


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, falling back to its aliases."""
    rules = create_small_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(read_table(spark, folder, "pages"), rules)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count and list the PII spans in each document."""

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    documents = read_table(spark, folder, "documents")
    detections = documents.select(
        "doc_id", PiiDetector.fit(documents).spans("text").alias("found")
    )
    base_spans = F.filter("found", lambda span: span.base)
    return detections.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from the benchmark."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a model fit on four of five folds. Null IDs are not held out."""
    documents = read_table(spark, folder, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    is_held_out = fold.eqNullSafe(HELD_OUT_FOLD)
    model = LanguageModel.fit(documents.where(~is_held_out))
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.value.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity grade, from 0 (clean) to 3, and its expected severity."""
    documents = read_table(spark, folder, "documents")
    return fit_toxicity_model(documents, read_table(spark, folder, "labels")).score(
        documents
    )


def token_shard_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as indexed token shards, then read back a summary of each document."""
    documents = read_table(spark, folder, "documents")
    encoding = _load_encoding("byte_bpe_50k", 0)
    shard_rows = TokenShards.write(documents, new_scratch_path(spark), encoding).read()
    return shard_rows.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def minhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using MinHash LSH."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return a summary per document."""
    return remove_duplicate_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens."""
    return pack_training_pieces(read_table(spark, folder, "documents")).drop("ids")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a connected component by exact Jaccard similarity.

    Uses five-word shingles and a similarity threshold of 0.8.
    """
    return jaccard_components(read_table(spark, folder, "documents"))


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel:
    """Fit the toxicity severity model to ``labels`` (``doc_id``, ``toxic``)."""
    grades = labels.select("doc_id", F.col("toxic").alias("grade"))
    return toxicity.ToxicityModel.fit(documents, grades, TOXICITY_SETTINGS)


def pack_training_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents using the training tokenizer; return pieces with token IDs and checksums."""
    return pack_documents(documents, _load_encoding("word_bpe_49k", 2)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _load_encoding(name: str, eos_token_id: int) -> Encoding:
    return Encoding.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json"), eos_token_id
    )
