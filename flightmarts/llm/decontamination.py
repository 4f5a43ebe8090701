"""Detect benchmark contamination in training documents using a positional index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.llm.corpus import KEY_COLUMNS, anti_join_keys
from flightmarts.llm.native_text import extract_words
from flightmarts.llm.positional_index import PositionalIndex
from flightmarts.llm.spans import total_span_length, merge_spans, empty_spans
from flightmarts.llm.tasks import materialize
from flightmarts.storage.scratch import new_scratch_path

WINDOW_WORDS = 10


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Find benchmark n-gram matches and return one row per document.

    Output columns: ``doc_id``, ``KEY_COLUMNS``, ``n_words``, ``n_hit``, ``spans``, ``item_ids``.

    Each word n-gram of a benchmark item (``item_id``, ``text``) is searched as a phrase; an item
    shorter than ``ngram_size`` is a single phrase. ``spans`` holds the merged word ranges covered
    by matches, ``n_hit`` counts those words, and ``item_ids`` is the sorted list of matched items.

    Null text has no words, so documents and items with null text never match. An item with a null
    ID contributes to ``spans`` but is omitted from ``item_ids``. Duplicate documents are preserved
    in the result, and duplicate items count once.
    """
    ngrams = materialize(_build_benchmark_ngrams(benchmark, ngram_size))
    phrases = ngrams.select("phrase_id", "words").dropDuplicates(["phrase_id"])
    vocabulary = benchmark.select(F.explode(extract_words("text")).alias("word"))
    index = PositionalIndex.build(
        documents, new_scratch_path(documents.sparkSession), vocabulary
    )
    matches = materialize(index.search(phrases, slop))
    matched_items = (
        matches.select("phrase_id", *KEY_COLUMNS)
        .distinct()
        .join(ngrams.select("phrase_id", "item_id"), "phrase_id")
        .groupBy(*KEY_COLUMNS)
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    annotated_documents = index.documents().join(
        merge_spans(matches, KEY_COLUMNS).join(matched_items, KEY_COLUMNS),
        KEY_COLUMNS,
        "left",
    )
    spans = F.coalesce("spans", empty_spans())
    return annotated_documents.select(
        "doc_id",
        *KEY_COLUMNS,
        "n_words",
        total_span_length(spans).alias("n_hit"),
        spans.alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop documents in which ``find_contamination`` finds a match, preserving all columns."""
    return anti_join_keys(
        documents,
        find_contamination(documents, benchmark, ngram_size, slop).where("n_hit > 0"),
    )


def _build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return distinct (``item_id``, ``words``, ``phrase_id``) rows; equal n-grams share an ID."""

    def slice_ngram(start: Column) -> Column:
        return F.slice("all_words", start, ngram_size)

    items = benchmark.select("item_id", extract_words("text").alias("all_words"))
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("all_words") - ngram_size + 1, F.lit(1))
    )
    ngrams = items.select(
        "item_id", F.explode(F.transform(starts, slice_ngram)).alias("words")
    )
    ngrams = ngrams.where(F.size("words") > 0).distinct()
    return ngrams.withColumn("phrase_id", F.xxhash64("words"))
