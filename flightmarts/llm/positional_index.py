"""Positional inverted index stored as Parquet and queried with joins, without Python UDFs."""

from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmarts.llm.corpus import KEY_COLUMNS, doc_id_from_key, to_keyed_documents
from flightmarts.llm.native_text import extract_words
from flightmarts.llm.tasks import materialize
from flightmarts.operators.joins import broadcast_if_small

POSTINGS_SCHEMA = "term bigint, doc_rank bigint, text_key int, position int"

# End-of-document sentinel. Real words are never empty, so it cannot be mistaken for one.
_END = ""

_OCCURRENCE_KEY = ["phrase_id", *KEY_COLUMNS, "start"]


class PositionalIndex:
    """Stores one posting per word occurrence: the word's 64-bit hash, document and position.

    Each file covers a subset of the documents and is sorted by term. Building the index needs no
    shuffle, and even the most frequent term's posting list is distributed across all files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.postings = spark.read.schema(POSTINGS_SCHEMA).parquet(path)

    @classmethod
    def build(
        cls, documents: DataFrame, path: str, vocabulary: DataFrame | None = None
    ) -> Self:
        """Index all documents and write the postings to ``path``, which must not exist yet.

        If a ``vocabulary`` (column ``word``) is given, only postings for those words are stored,
        and the index matches only phrases made up of them.
        """
        words = F.concat(extract_words("text"), F.array(F.lit(_END)))
        word_positions = to_keyed_documents(documents).select(
            *KEY_COLUMNS, F.posexplode(words).alias("position", "word")
        )
        postings = word_positions.select(
            F.xxhash64("word").alias("term"), *KEY_COLUMNS, "position"
        )
        if vocabulary is not None:
            sentinel = documents.sparkSession.range(1).select(F.lit(_END))
            vocab_terms = (
                vocabulary.select("word")
                .union(sentinel)
                .select(F.xxhash64("word").alias("term"))
            )
            postings = postings.join(
                broadcast_if_small(vocab_terms.distinct()), "term", "left_semi"
            )
        postings.sortWithinPartitions("term").write.parquet(path)
        return cls(documents.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return one row (``doc_id``, ``KEY_COLUMNS``, ``n_words``) per indexed row."""
        sentinels = self.postings.where(F.col("term") == F.xxhash64(F.lit(_END)))
        return sentinels.select(
            doc_id_from_key(),
            *KEY_COLUMNS,
            F.col("position").cast("bigint").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all phrase matches (``phrase_id``, ``doc_id``, ``KEY_COLUMNS``, ``start``, ``end``).

        ``phrases`` has a unique ``phrase_id`` and ``words`` as produced by ``extract_words``. The
        words must occur in order, with at most ``slop`` other words between them in total.
        Positions are zero-based word offsets; ``end`` is exclusive and belongs to the shortest
        match for each ``start``. Empty phrases never match, and matches from duplicate document
        rows are deduplicated.
        """
        terms = materialize(self._by_rarity(phrases))
        rarest_starts, second_rarest_starts = (
            self._starts(
                terms.where(F.col("rarity") == F.least("length", F.lit(rank))), slop
            )
            for rank in (1, 2)
        )
        candidates = materialize(
            rarest_starts.join(
                second_rarest_starts, _OCCURRENCE_KEY, "left_semi"
            ).distinct()
        )

        position = F.col("start") + F.col("offset") + F.col("shift")
        expected_terms = _explode_slop_shifts(candidates.join(terms, "phrase_id"), slop)
        candidate_docs = broadcast_if_small(candidates.select(*KEY_COLUMNS).distinct())
        matched_terms = expected_terms.withColumn("position", position).join(
            self.postings.join(candidate_docs, KEY_COLUMNS, "left_semi"),
            ["term", *KEY_COLUMNS, "position"],
            "left_semi",
        )
        placements = F.sort_array(F.collect_list(F.struct("offset", "shift")))
        last_match = F.aggregate(
            placements, _placement_struct(-1, 0), _match_next_term
        ).alias("last")
        full_matches = (
            matched_terms.groupBy(*_OCCURRENCE_KEY, "length")
            .agg(last_match)
            .where("last.offset = length - 1")
        )
        end = F.col("start") + F.col("length") + F.col("last.shift")
        return full_matches.select(
            "phrase_id", doc_id_from_key(), *KEY_COLUMNS, "start", end.alias("end")
        )

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Rank the terms of each phrase by posting list length, shortest first."""
        terms = phrases.select(
            "phrase_id",
            F.size("words").alias("length"),
            F.posexplode("words").alias("offset", "w"),
        ).select("phrase_id", "length", "offset", F.xxhash64("w").alias("term"))
        query_terms = broadcast_if_small(terms.select("term").distinct())
        posting_counts = (
            self.postings.join(query_terms, "term", "left_semi").groupBy("term").count()
        )
        rarity_window = Window.partitionBy("phrase_id").orderBy(
            F.asc_nulls_first("count"), "offset"
        )
        terms_with_counts = terms.join(
            broadcast_if_small(posting_counts), "term", "left"
        )
        return terms_with_counts.withColumn(
            "rarity", F.row_number().over(rarity_window)
        ).drop("count")

    def _starts(self, terms: DataFrame, slop: int) -> DataFrame:
        """Derive candidate phrase start positions from the postings of the given terms."""
        probes = broadcast_if_small(
            _explode_slop_shifts(terms.select("phrase_id", "term", "offset"), slop)
        )
        start = F.col("position") - F.col("offset") - F.col("shift")
        starts = self.postings.join(probes, "term").select(
            "phrase_id", *KEY_COLUMNS, start.alias("start")
        )
        return starts.where("start >= 0")


def _explode_slop_shifts(terms: DataFrame, slop: int) -> DataFrame:
    """Explode each term into one row per possible ``shift`` (number of extra words before it)."""
    max_shift = F.when(F.col("offset") == 0, 0).otherwise(slop)
    return terms.withColumn("shift", F.explode(F.sequence(F.lit(0), max_shift)))


def _placement_struct(offset: int, shift: int) -> Column:
    return F.struct(F.lit(offset), F.lit(shift)).cast("struct<offset: int, shift: int>")


def _match_next_term(last: Column, placement: Column) -> Column:
    """Greedily advance to the earliest placement of the next term after the last matched term."""
    extends_match = (placement.offset == last.offset + 1) & (
        placement.shift >= last.shift
    )
    return F.when(extends_match, placement).otherwise(last)
