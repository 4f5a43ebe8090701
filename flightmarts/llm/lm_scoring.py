"""Score whole documents with a recurrent language model trained on the corpus.

Text is split on ASCII whitespace, A-Z is lowercased, and an EOS token is appended to each document.
Tokens are identified by 64-bit hashes and counted exactly in Spark. The network predicts the most
frequent tokens plus an UNK token, whose probability is distributed over all other tokens by count.
The model therefore covers the same event space as the unigram baseline.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmarts.llm.arrays import Ragged, lengths_to_offsets
from flightmarts.llm.corpus import to_keyed_documents
from flightmarts.llm.descent import Adam
from flightmarts.llm.gru import EOS_TOKEN_ID, Gru, GruConfig
from flightmarts.llm.tasks import (
    Batches,
    Columns,
    chunk_by_bytes,
    map_groups,
    map_partitions,
    materialize,
    split_text_batches,
)
from flightmarts.llm.words import Words

SMOOTHING = 0.5

_EOS_HASH = 0
_UNK_TOKEN_ID = EOS_TOKEN_ID + 1
_STREAM_BYTES = 16 << 20
_WEIGHTS_PER_BLOCK = 4096

_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_listed bigint, n_other bigint, network double,"
    " modelled double, listed double, unlisted array<bigint>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Each training document is read once, in one of the ``phases`` (share of documents, learning
    rate). In each phase, every task trains a replica of the network on its partition, and the
    replicas are averaged. Short early phases align the replicas' features before they diverge. At
    most ``listed_tokens`` counts are broadcast; the remaining counts are looked up with a join.
    """

    modelled_tokens: int = 4096
    classes: int = 32
    embedding: int = 16
    hidden: int = 24
    window: int = 24
    phases: tuple[tuple[int, float], ...] = ((1, 0.03), (3, 0.02), (12, 0.01))
    listed_tokens: int = 1 << 19
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent tokens and their counts, plus totals over all training tokens."""

    hashes: np.ndarray
    counts: np.ndarray
    modelled: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def of(cls, counts: DataFrame, config: TrainingConfig) -> Self:
        """Build a vocabulary ordered as EOS, UNK, then words by descending frequency."""
        frequency_bucket = F.floor(16 * F.log2("count"))
        histogram = (
            counts.groupBy(frequency_bucket).agg(F.count("*"), F.sum("count")).collect()
        )
        buckets, distinct_counts, token_counts = (
            np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 3).T
        )
        cutoff_bucket = buckets[np.cumsum(distinct_counts) > config.listed_tokens].max(
            initial=-1
        )
        top_tokens = counts.where(
            (frequency_bucket > int(cutoff_bucket)) | (F.col("token") == _EOS_HASH)
        ).toArrow()
        top_tokens = top_tokens.sort_by(
            [("count", "descending"), ("token", "ascending")]
        )
        hashes = top_tokens["token"].to_numpy()
        frequencies = top_tokens["count"].to_numpy()
        is_word = ~np.isin(hashes, (_EOS_HASH, _UNK_TOKEN_ID))
        return cls(
            np.concatenate([[_EOS_HASH, _UNK_TOKEN_ID], hashes[is_word]]),
            np.concatenate(
                [[frequencies[hashes == _EOS_HASH].sum(), 0], frequencies[is_word]]
            ),
            min(config.modelled_tokens, int(is_word.sum())) + 2,
            int(token_counts.sum()),
            int(distinct_counts.sum()),
        )

    @property
    def total_mass(self) -> float:
        """Sum of the smoothed counts of all known tokens plus one unknown token."""
        return self.n_tokens + SMOOTHING * (self.n_distinct + 1)

    def masses(self) -> np.ndarray:
        """Return the smoothed count of each token that the network predicts."""
        smoothed_counts = self.counts[: self.modelled] + SMOOTHING
        smoothed_counts[_UNK_TOKEN_ID] += max(
            self.total_mass - smoothed_counts.sum(), 0
        )
        return smoothed_counts

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the vocabulary index of each token hash, or -1 if it is out of vocabulary."""
        return self._index.get_indexer(hashes)

    def network_ids(self, indices: np.ndarray) -> np.ndarray:
        """Map vocabulary indices to network input ids, using UNK for tokens it does not model."""
        ids = np.where(
            (indices < 0) | (indices >= self.modelled), _UNK_TOKEN_ID, indices
        )
        return ids.astype(np.min_scalar_type(self.modelled))

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the materialized counts (``token``, ``count``) of all training tokens."""

    network: Gru
    vocabulary: Broadcast
    counts: DataFrame
    window: int

    @classmethod
    def fit(
        cls, documents: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> Self:
        """Count tokens and train on every row. Empty input yields an untrained model."""
        texts = to_keyed_documents(documents)
        partial_counts = map_partitions(
            texts.select("text"), _count, "token bigint, count bigint"
        )
        counts = materialize(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        vocabulary = Vocabulary.of(counts, config)
        broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(vocabulary)

        smoothed_counts = vocabulary.masses()
        gru_config = GruConfig.for_counts(
            smoothed_counts, config.classes, config.embedding, config.hidden
        )
        network = Gru.untrained(gru_config, smoothed_counts, config.seed)
        phase_offsets = lengths_to_offsets(
            np.array([n_buckets for n_buckets, _ in config.phases])
        ).tolist()
        bucket = F.pmod(
            F.xxhash64("doc_rank", F.lit(config.seed)), F.lit(phase_offsets[-1])
        )
        for (n_buckets, rate), first_bucket in zip(config.phases, phase_offsets):
            phase_texts = texts.where(
                bucket.between(first_bucket, first_bucket + n_buckets - 1)
            ).select("text")
            network = _train_and_average(
                phase_texts,
                network,
                partial(_train_partition, broadcast_vocabulary, config.window, rate),
            )
        return cls(network, broadcast_vocabulary, counts, config.window)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per document.

        ``score`` is the model's log10 probability of the full text, without truncation, and
        ``base_score`` is the same under a smoothed unigram model. ``n_known`` counts tokens seen in
        training. Null text is treated as empty and contains only the EOS token. Ids are passed
        through and may be null. Duplicate rows are preserved.
        """
        score_fn = partial(_score_partition, self.vocabulary, self.window, self.network)
        scored = map_partitions(
            to_keyed_documents(documents).select("doc_id", "text"),
            score_fn,
            _SCORE_SCHEMA,
        )
        scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
        log_count = F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)
        oov_stats = (
            scored.select("row", F.explode("unlisted").alias("token"))
            .join(self.counts, "token", "left")
            .groupBy("row")
            .agg(F.sum(log_count).alias("rest"), F.count("count").alias("n_rest"))
        )
        joined = (
            scored.drop("unlisted")
            .join(oov_stats, "row", "left")
            .fillna(0, ["rest", "n_rest"])
        )
        vocabulary = self.vocabulary.value
        unk_log_counts = F.col("listed") + F.col("rest")
        log_total_mass = math.log10(vocabulary.total_mass)
        log_unk_mass = math.log10(vocabulary.masses()[_UNK_TOKEN_ID])
        return joined.select(
            "doc_id",
            "n_tokens",
            (F.col("n_listed") + F.col("n_rest")).alias("n_known"),
            (
                F.col("modelled") + unk_log_counts - F.col("n_tokens") * log_total_mass
            ).alias("base_score"),
            (F.col("network") + unk_log_counts - F.col("n_other") * log_unk_mass).alias(
                "score"
            ),
        )


def _tokenise(texts: pa.Array) -> Ragged:
    word_hashes = Words.of(texts).hashes()
    with_eos = np.insert(
        word_hashes.values.view(np.int64), word_hashes.offsets[1:], _EOS_HASH
    )
    return Ragged(with_eos, word_hashes.offsets + np.arange(len(word_hashes) + 1))


def _count(batches: Batches) -> Iterator[Columns]:
    hashes = (_tokenise(batch["text"]).values for batch in split_text_batches(batches))
    for chunk in chunk_by_bytes(hashes, _STREAM_BYTES):
        tokens, counts = np.unique(np.concatenate(chunk), return_counts=True)
        yield {"token": tokens, "count": counts}


def _train_and_average(texts: DataFrame, network: Gru, train_fn: partial) -> Gru:
    """Train one replica per partition and average them block by block, weighted by token count."""
    schema = "block int, tokens bigint, weights binary"
    replica_blocks = map_partitions(texts, partial(train_fn, network), schema)
    blocks = sorted(
        map_groups(replica_blocks, "block", _average_weight_block, schema).collect()
    )
    if not blocks:
        return network
    weights = np.frombuffer(b"".join(block.weights for block in blocks), np.float32)
    return Gru(network.shape, weights)


def _train_partition(
    shared: Broadcast, window: int, rate: float, network: Gru, batches: Batches
) -> Iterator[Columns]:
    vocabulary = shared.value
    network = Gru(network.shape, network.weights.copy())
    n_tokens = 0
    # The floor stops Adam from amplifying the small, consistent gradients of rare tokens.
    optimizer = Adam(network.weights, floor=1e-4)
    indices = (
        vocabulary.numbers(_tokenise(batch["text"]).values)
        for batch in split_text_batches(batches)
    )
    for chunk in chunk_by_bytes(map(vocabulary.network_ids, indices), _STREAM_BYTES):
        token_ids = np.concatenate(chunk)
        network.learn(token_ids, window, optimizer, rate)
        n_tokens += len(token_ids)
    if n_tokens:
        block_offsets = np.arange(0, len(network.weights), _WEIGHTS_PER_BLOCK)
        blocks = Ragged(network.weights, np.append(block_offsets, len(network.weights)))
        yield {
            "block": block_offsets,
            "tokens": [n_tokens] * len(blocks),
            "weights": blocks.to_binary(),
        }


def _average_weight_block(batches: Batches) -> Iterator[Columns]:
    weighted_sum, n_tokens = 0.0, 0
    for batch in batches:
        token_counts = batch["tokens"].to_numpy()
        replica_weights = Ragged.from_binary(batch["weights"], "f4").values.reshape(
            len(batch), -1
        )
        weighted_sum = weighted_sum + token_counts @ replica_weights
        n_tokens = n_tokens + token_counts.sum()
        block = batch["block"][:1]
    yield {
        "block": block,
        "tokens": [n_tokens],
        "weights": [np.float32(weighted_sum / n_tokens).tobytes()],
    }


def _score_partition(
    shared: Broadcast, window: int, network: Gru, batches: Batches
) -> Iterator[Columns]:
    """Score documents in large batches, so that one long document stalls few parallel sequences."""
    encoded_batches = (
        _look_up(shared.value, batch) for batch in split_text_batches(batches)
    )
    for chunk in chunk_by_bytes(encoded_batches, _STREAM_BYTES):
        rows = pa.concat_batches(chunk)
        log_probs = network.log_likelihoods(rows["ids"].flatten().to_numpy(), window)
        doc_offsets = lengths_to_offsets(rows["n_tokens"].to_numpy())[:-1]
        doc_scores = np.add.reduceat(
            log_probs, doc_offsets, dtype=np.float64
        ) / math.log(10)
        yield dict(zip(rows.column_names, rows.columns), network=doc_scores)


def _look_up(vocabulary: Vocabulary, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return each document's network input ids, log count sums and out-of-vocabulary tokens."""
    tokens = _tokenise(batch["text"])
    indices = vocabulary.numbers(tokens.values)
    token_ids = vocabulary.network_ids(indices)
    counts = vocabulary.counts[indices] * (indices >= 0)
    is_unk = token_ids == _UNK_TOKEN_ID
    log_counts = np.log10(counts + SMOOTHING)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(np.arange(len(batch))),
            "n_tokens": tokens.lengths,
            "n_listed": tokens.where(counts > 0).lengths,
            "n_other": tokens.where(is_unk).lengths,
            "modelled": tokens.with_values(log_counts * ~is_unk).sums(),
            "listed": tokens.with_values(log_counts * (is_unk & (indices >= 0))).sums(),
            "unlisted": tokens.where(indices < 0).to_lists(),
            "ids": tokens.with_values(token_ids).to_lists(),
        }
    )
