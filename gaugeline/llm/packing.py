"""Pack documents into fixed-length training sequences, grouping related documents in the same sequence."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from gaugeline.llm import bpe
from gaugeline.llm.arrays import lengths_to_offsets
from gaugeline.llm.bm25 import Bm25Index
from gaugeline.llm.corpus import (
    ROW_BYTES,
    as_bytes,
    iter_chunks,
    prepare_documents,
    count_partitions,
    stage_table,
)
from gaugeline.llm.parcels import repartition_and_group
from gaugeline.llm.words import ALPHANUMERIC, Words
from gaugeline.operators.skew import join_many_to_one

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Shorter words are mostly stop words, which say nothing about the topic.
_MIN_KEYWORD_BYTES = 6
# Documents with the same keyword are salted into buckets, sized so that this many fill a shard.
_BUCKETS_PER_SHARD = 16

_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    window: int = 1024,
    end_id: int = 0,
    query_terms: int = 32,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into sequences of ``window`` tokens.

    Documents are partitioned by keyword into shards of about ``shard_bytes``, each with its own BM25 index. Each
    sequence starts with a seed document, whose ``query_terms`` highest-weighted terms are used to query the index.
    The top-scoring unused documents fill the window. The document that overflows is split and seeds the next
    sequence, so only a shard's last sequence needs padding. ``tokenizer_file`` is read only on the driver, by
    default from ``$TOKENIZER_DIR``.

    Returns one row per document piece with ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence) and ``ids``, as little-endian 32-bit integers.
    Score ties are broken by lowest id. Null text is treated as empty and has only ``end_id``, rows with a null id
    are dropped, rows with the same id are treated as one document, and other columns are ignored.
    """
    tokenizer = Tokenizer.from_file(
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoders = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, bpe.build_fast_encoder(tokenizer))
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        id_order = np.argsort(shard["doc_id"].to_numpy())
        doc_ids = shard["doc_id"].to_numpy()[id_order]
        texts = as_bytes(shard["text"].take(id_order))
        token_ids = bpe.encode(texts, *encoders.value)
        end_token = np.array([end_id]).astype("<u4")
        sizes = np.array(list(map(len, token_ids))) + 1
        order = _retrieval_order(Bm25Index(texts), sizes, window, query_terms)

        doc_offsets = lengths_to_offsets(sizes[order])
        boundaries = np.union1d(doc_offsets, np.arange(0, doc_offsets[-1], window))
        piece_offsets = boundaries[:-1]
        lengths = np.diff(boundaries)
        ranks = doc_offsets.searchsorted(piece_offsets, "right") - 1
        doc_indices = order[ranks]
        starts = piece_offsets - doc_offsets[ranks]
        packed_ids = np.concatenate(
            [part for i in order.tolist() for part in (token_ids[i], end_token)],
            dtype="<u4",
        )
        buffers = [
            None,
            pa.py_buffer(boundaries * packed_ids.itemsize),
            pa.py_buffer(packed_ids),
        ]
        pieces = {
            "doc_id": doc_ids[doc_indices],
            "start": starts,
            "length": lengths,
            "doc_tokens": sizes[doc_indices],
            "sequence_id": (shard["shard"][0].as_py() << 32) + piece_offsets // window,
            "offset": piece_offsets % window,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(piece_offsets), buffers
            ).cast(pa.binary()),
        }
        return pa.table(pieces)

    return _group_by_shard(prepare_documents(docs), shard_bytes).applyInArrow(
        pack_shard, _PIECES_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one training row per ``sequence_id`` with its pieces' ``doc_ids``, ``lengths`` and concatenated ``ids``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
        )
    )


def _group_by_shard(corpus: DataFrame, shard_bytes: int) -> GroupedData:
    """Group by a ``shard`` key that tends to co-locate related documents. Hot keywords are salted to avoid skew."""
    # Mark the UDF as nondeterministic, or Catalyst re-evaluates it in every filter on its result.
    keyed = corpus.withColumn(
        "keyword", arrow_udf(_keyword_column, "bigint").asNondeterministic()("text")
    )
    sizes = stage_table(
        keyed.groupBy("keyword").agg(
            F.sum(octet_length("text") + ROW_BYTES).alias("size")
        ),
        "keywords",
    )
    n_shards = count_partitions(sizes.agg(F.sum("size")).first()[0] or 0, shard_bytes)
    bucket_counts = sizes.select(
        "keyword", ceil(col("size") * _BUCKETS_PER_SHARD / shard_bytes).alias("n_lots")
    )
    hot_keys = stage_table(bucket_counts.filter(col("n_lots") > 1), "common-keywords")
    shard = pmod(xxhash64("keyword", pmod(xxhash64("doc_id"), "n_lots")), lit(n_shards))
    sharded = join_many_to_one(keyed, hot_keys, ["keyword"], "left").select(
        "doc_id", "text", shard.alias("shard")
    )
    return repartition_and_group(sharded, "shard", n_groups=n_shards)


def _keyword_column(texts: pa.Array) -> pa.Array:
    return pa.array(
        np.concatenate(
            [
                _minhash_keywords(chunk)
                for chunk in iter_chunks([pa.record_batch([texts], ["text"])])
            ]
        )
    )


def _minhash_keywords(chunk: pa.RecordBatch) -> np.ndarray:
    """Return each text's keyword MinHash. The collision probability is the Jaccard similarity of the keyword sets."""
    words = Words(as_bytes(chunk["text"]), ALPHANUMERIC)
    keyword_indices = np.flatnonzero(words.ends - words.starts >= _MIN_KEYWORD_BYTES)
    offsets = keyword_indices.searchsorted(words.offsets)
    nonempty = np.flatnonzero(np.diff(offsets))
    min_hashes = np.full(len(chunk), np.iinfo(np.int64).max)
    min_hashes[nonempty] = np.minimum.reduceat(
        words.hashes(keyword_indices).view(np.int64), offsets[nonempty]
    )
    return min_hashes


def _retrieval_order(
    index: Bm25Index, sizes: np.ndarray, window: int, query_terms: int
) -> np.ndarray:
    """Return document indices in packing order, chosen greedily by BM25 score against each sequence's seed."""
    order = np.zeros(len(sizes), np.int64)
    used = np.zeros(len(sizes), bool)
    scores, window_offset = np.zeros(len(sizes)), 0
    for rank in range(len(sizes)):
        order[rank] = doc = scores.argmax()
        used[doc], scores[doc] = True, -1
        if window_offset == 0 or window_offset + sizes[doc] > window:
            scores = np.where(used, -1, index.scores(doc, query_terms))
        window_offset = (window_offset + sizes[doc]) % window
    return order
