"""Train a hashed maximum-entropy language model on a corpus, and score documents with it.

Text is tokenized on ASCII whitespace, with A to Z lowercased and an end-of-text token appended. The most frequent
tokens each have a dedicated softmax output (:mod:`gaugeline.llm.maxent`). The rest are hashed to the remaining
outputs and split each output's probability in proportion to their counts. The full vocabulary stays in a DataFrame.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    log10,
    pmod,
    xxhash64,
)

from gaugeline.llm import maxent
from gaugeline.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    build_struct_list_array,
)
from gaugeline.llm.corpus import (
    arrow_schema,
    as_bytes,
    iter_chunks,
    prepare_documents,
    count_partitions,
    stage_table,
)
from gaugeline.llm.maxent import FANOUT, MAX_WEIGHT, N_OUTPUTS
from gaugeline.operators.skew import join_many_to_one

_OWN_OUTPUTS = _SHARED_OUTPUTS = N_OUTPUTS // 2
# Additive smoothing constant for the unigram model.
_SMOOTHING = 0.5
# The pseudocount damps updates as if each branch had already been observed, and expected, this many times.
# Features are highly correlated and updated simultaneously, so each takes only a partial step.
_PRIOR_COUNT, _STEP = 30, 0.4
_COUNT_BATCH_BYTES = 4 << 20

_PARAMETERS = (
    "frequent_tokens",
    "frequent_counts",
    "output_counts",
    "weights",
    "totals",
)
_TOKEN_COUNTS_SCHEMA = "token bigint, count bigint"
_GRADIENT_SCHEMA = "block bigint, counts binary"
_PARTIAL_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, smoothed double, modelled double, "
    "rare array<struct<token: bigint, modelled: float>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    ``vocabulary`` holds the ``count`` of every ``token``. ``frequent`` holds the top tokens by descending count.
    """

    vocabulary: DataFrame
    frequent: pd.Series
    output_counts: np.ndarray
    weights: np.ndarray
    n_distinct: int
    n_singletons: int

    @property
    def n_tokens(self) -> int:
        return int(self.output_counts.sum())

    @property
    def unknown_share(self) -> float:
        """The Good-Turing estimate of the probability of an out-of-vocabulary token."""
        return (self.n_singletons + 1) / (self.n_tokens + 2)

    def save(self, path: str) -> None:
        """Write the model as Parquet tables to a new directory."""
        self.vocabulary.write.parquet(f"{path}/vocabulary")
        totals = [self.n_distinct, self.n_singletons]
        arrays = (
            self.frequent.index,
            self.frequent,
            self.output_counts,
            self.weights,
            totals,
        )
        parameters = pa.table(
            {name: [np.ravel(values)] for name, values in zip(_PARAMETERS, arrays)}
        )
        self.vocabulary.sparkSession.createDataFrame(parameters).write.parquet(
            f"{path}/parameters"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        stored = spark.read.parquet(f"{path}/parameters").toArrow()
        tokens, counts, output_counts, weights, totals = (
            stored[name][0].values.to_numpy() for name in _PARAMETERS
        )
        vocabulary = spark.read.schema(_TOKEN_COUNTS_SCHEMA).parquet(
            f"{path}/vocabulary"
        )
        return cls(
            vocabulary,
            pd.Series(counts, tokens),
            output_counts,
            weights.reshape(-1, FANOUT),
            *totals.tolist(),
        )


def plan_training(n_tokens: int, table_bytes: int) -> tuple[int, int]:
    """Return the number of gradient updates and hash table bits for a corpus of ``n_tokens`` tokens.

    The weight table gets one row per two to four tokens, capped at ``table_bytes``. Starting at 2^24 tokens,
    each doubling of the corpus adds one update.
    """
    max_bits = max(table_bytes // (4 * FANOUT), 1).bit_length() - 1
    return max(4, n_tokens.bit_length() - 20), min(
        max(17, n_tokens.bit_length() - 2), max_bits
    )


def train(
    docs: DataFrame,
    updates: int | None = None,
    table_bits: int | None = None,
    frequent_tokens: int = 1 << 19,
    table_bytes: int = 32 << 20,
) -> LanguageModel:
    """Train on every token of ``docs`` for one epoch, split into ``updates`` gradient steps.

    Tasks receive 2^``table_bits`` rows of 8 weights and the counts of the top ``frequent_tokens`` tokens;
    ``frequent_tokens`` does not affect scores. ``updates`` and ``table_bits`` default to the values from
    :func:`plan_training`. The driver and each task hold several arrays of up to ``table_bytes``.

    Null text is treated as empty, rows with a null id are dropped, and rows with the same id are treated as one
    document. Empty input produces a model with an empty vocabulary.
    """
    corpus = prepare_documents(docs)
    partial_counts = corpus.select("text").mapInArrow(
        _count_tokens, _TOKEN_COUNTS_SCHEMA
    )
    vocabulary = stage_table(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")), "vocabulary"
    )
    top_tokens = (
        vocabulary.orderBy(desc("count"), "token")
        .limit(max(frequent_tokens, _OWN_OUTPUTS))
        .toArrow()
    )
    frequent = pd.Series(top_tokens["count"].to_numpy(), top_tokens["token"].to_numpy())

    per_output = vocabulary.groupBy(pmod("token", lit(_SHARED_OUTPUTS)))
    totals = per_output.agg(
        F.sum("count"), count("*"), count_if(col("count") == 1)
    ).collect()
    buckets, n_tokens, n_distinct, n_singletons = (
        np.array(totals, np.int64).reshape(-1, 4).T
    )
    dedicated = frequent.iloc[:_OWN_OUTPUTS]
    output_counts = np.zeros(N_OUTPUTS, np.int64)
    output_counts[: len(dedicated)], output_counts[_OWN_OUTPUTS + buckets] = (
        dedicated,
        n_tokens,
    )
    np.subtract.at(
        output_counts,
        _OWN_OUTPUTS + dedicated.index.to_numpy() % _SHARED_OUTPUTS,
        dedicated.to_numpy(),
    )

    planned_updates, planned_bits = plan_training(int(n_tokens.sum()), table_bytes)
    updates = planned_updates if updates is None else updates
    weights = np.zeros(
        (1 << (planned_bits if table_bits is None else table_bits), FANOUT), np.float32
    )
    cumulative_counts = np.full(weights.shape, _PRIOR_COUNT, np.float32)
    # Each task emits a dense gradient, so give it several tokens per weight row to amortize the cost.
    n_tasks = count_partitions(n_tokens.sum() / max(updates, 1), 4 * len(weights))
    for update in range(updates if len(dedicated) else 0):
        batch = (
            corpus.where(pmod(xxhash64("doc_id"), lit(updates)) == update)
            .select("text")
            .coalesce(n_tasks)
        )
        observed, expected = _compute_gradient(
            batch,
            dedicated.index,
            output_counts,
            weights,
            n_blocks=min(8 * n_tasks, weights.size),
        )
        cumulative_counts += (observed + expected) / 2
        weights += _STEP * (observed - expected) / cumulative_counts
        np.clip(weights, -MAX_WEIGHT, MAX_WEIGHT, out=weights)
        del observed, expected
    return LanguageModel(
        vocabulary,
        frequent,
        output_counts,
        weights,
        int(n_distinct.sum()),
        int(n_singletons.sum()),
    )


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each document with the language model and a unigram baseline.

    Returns one row per document with ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` and
    ``unigram_score``. The scores are the log10 probabilities of the whole text under the model and under add-half
    smoothed unigram counts. Both treat all out-of-vocabulary tokens as a single unknown token.

    Null text is treated as empty and has only the end-of-text token, rows with a null id are dropped, rows with
    the same id are treated as one document, and other columns are ignored. No text is shuffled: only tokens
    outside ``model.frequent`` are joined with the vocabulary.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.frequent, model.output_counts, model.weights)
    )
    schema = arrow_schema(_PARTIAL_SCORES_SCHEMA)

    def score_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.record_batch(
                _compute_partial_scores(chunk, *broadcast_model.value), schema=schema
            )

    partial_scores = stage_table(
        prepare_documents(docs).mapInArrow(score_frequent, _PARTIAL_SCORES_SCHEMA),
        "partial-scores",
    )
    rare_scores = join_many_to_one(
        partial_scores.select("doc_id", inline("rare")), model.vocabulary, ["token"]
    ).select(
        "doc_id",
        lit(0).alias("n_tokens"),
        lit(1).alias("n_known"),
        log10(col("count") + _SMOOTHING).alias("smoothed"),
        (log10("count") + col("modelled")).alias("modelled"),
    )
    n_tokens = F.sum("n_tokens")
    n_known = F.sum("n_known")
    log_normalizer = math.log10(model.n_tokens + _SMOOTHING * (model.n_distinct + 1))
    unigram = (
        F.sum("smoothed")
        + (n_tokens - n_known) * math.log10(_SMOOTHING)
        - n_tokens * log_normalizer
    )
    oov_term = n_known * math.log10(1 - model.unknown_share) + (
        n_tokens - n_known
    ) * math.log10(model.unknown_share)
    return (
        rare_scores.unionByName(partial_scores.drop("rare"))
        .groupBy("doc_id")
        .agg(
            n_tokens.alias("n_tokens"),
            n_known.alias("n_known"),
            (F.sum("modelled") + oov_term).alias("score"),
            unigram.alias("unigram_score"),
        )
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, _COUNT_BATCH_BYTES):
        parts = (
            maxent.tokenize(as_bytes(chunk["text"])) for chunk in iter_chunks([batch])
        )
        tokens, counts = np.unique(
            np.concatenate([stream[positions] for stream, positions, _ in parts]),
            return_counts=True,
        )
        yield pa.record_batch({"token": tokens.view(np.int64), "count": counts})


def _map_tokens_to_outputs(tokens: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Map each token to its softmax output, given its frequency rank (-1 for unranked tokens)."""
    return np.where(
        (ranks >= 0) & (ranks < _OWN_OUTPUTS),
        ranks,
        _OWN_OUTPUTS + tokens % _SHARED_OUTPUTS,
    )


def _compute_gradient(
    texts: DataFrame,
    dedicated_tokens: pd.Index,
    output_counts: np.ndarray,
    weights: np.ndarray,
    n_blocks: int,
):
    """Return the observed and expected counts for each weight, summed across tasks block by block."""
    broadcast_weights = texts.sparkSession.sparkContext.broadcast(weights)
    priors = maxent.prior_logits(output_counts)
    shape = (2, *weights.shape)

    def compute_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.float32)
        for chunk in iter_chunks(batches):
            stream, positions, _ = maxent.tokenize(as_bytes(chunk["text"]))
            tokens = stream[positions].view(np.int64)
            outputs = _map_tokens_to_outputs(
                tokens, dedicated_tokens.get_indexer(tokens)
            )
            maxent.accumulate_gradient_counts(
                broadcast_weights.value,
                priors,
                maxent.hash_features(stream, positions),
                outputs,
                counts,
            )
        blocks = [block.tobytes() for block in np.array_split(counts.ravel(), n_blocks)]
        yield pa.record_batch({"block": np.arange(n_blocks), "counts": blocks})

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for block, counts in zip(batch["block"].to_pylist(), batch["counts"]):
                sums[block] = np.frombuffer(counts.as_buffer(), np.float32) + sums.get(
                    block, np.float64(0)
                )
        for block, counts in sums.items():
            yield pa.record_batch(
                {"block": [block], "counts": [counts.astype(np.float32).tobytes()]}
            )

    total = np.zeros(math.prod(shape), np.float32)
    block_views = np.array_split(total, n_blocks)
    summed = (
        texts.mapInArrow(compute_counts, _GRADIENT_SCHEMA)
        .repartition("block")
        .mapInArrow(sum_blocks, _GRADIENT_SCHEMA)
    )
    # Fetch one partition at a time so the driver holds only one copy of the gradient.
    for block, counts in summed.toLocalIterator():
        block_views[block][:] = np.frombuffer(counts, np.float32)
    broadcast_weights.destroy()
    return total.reshape(shape)


def _compute_partial_scores(
    chunk: pa.RecordBatch,
    frequent: pd.Series,
    output_counts: np.ndarray,
    weights: np.ndarray,
) -> dict:
    """Sum each document's scores over its frequent tokens, and list its remaining tokens in ``rare``.

    The scores in ``rare`` omit the token count term, which is added after the vocabulary join.
    """
    stream, positions, n_tokens = maxent.tokenize(as_bytes(chunk["text"]))
    tokens = stream[positions].view(np.int64)
    ranks = frequent.index.get_indexer(tokens)
    outputs = _map_tokens_to_outputs(tokens, ranks)
    features = maxent.hash_features(stream, positions)
    scores = maxent.log10_probabilities(
        weights, maxent.prior_logits(output_counts), features, outputs
    )
    scores = (scores - np.log10(np.maximum(output_counts, 1))[outputs]).astype(
        np.float32
    )

    known = np.flatnonzero(ranks >= 0)
    rare = np.flatnonzero(ranks < 0)
    doc_indices = lengths_to_parent_indices(n_tokens)[known]
    counts = frequent.to_numpy()[ranks[known]]
    return {
        "doc_id": chunk["doc_id"],
        "n_tokens": n_tokens,
        "n_known": np.bincount(doc_indices, minlength=len(chunk)),
        "smoothed": np.bincount(doc_indices, np.log10(counts + _SMOOTHING), len(chunk)),
        "modelled": np.bincount(
            doc_indices, np.log10(counts) + scores[known], len(chunk)
        ),
        "rare": build_struct_list_array(
            rare.searchsorted(lengths_to_offsets(n_tokens)),
            token=tokens[rare],
            modelled=scores[rare],
        ),
    }
