"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve the input columns,
whatever their names. Null and empty texts pass every filter and are encoded as a single
end-of-text token. Rows with a null id are processed like any other, duplicate rows that contain
words are deduplicated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmarts.llm.corpus import read_table
from flightmarts.llm.decontamination import drop_contaminated
from flightmarts.llm.jaccard_join import drop_near_duplicates
from flightmarts.llm.pii import PiiDetector
from flightmarts.llm.queries import fit_toxicity_model, pack_training_pieces
from flightmarts.llm.tasks import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the toxicity model on ``labels`` and drop documents with a severity above clean."""
    return fit_toxicity_model(docs, read_table(spark, sf_dir, "labels")).drop_toxic(
        docs
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (word 5-gram Jaccard threshold of 0.8)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with any ``benchmark`` item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` if present."""
    masked = docs.withColumn("text", PiiDetector.fit(docs).masked("text"))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 4,096-token sequences, returning one row per piece."""
    return pack_training_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
