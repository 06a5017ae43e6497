"""Find the hashes that each document shares with other documents.

Each partition pre-aggregates its hashes, so even a hash present in every document is shuffled to its bucket
only once per partition. Hashes are truncated to 32 bits plus the bucket id, so about one in a few thousand
collides. Collisions are consistent across documents and can only overestimate a count.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeline.llm.arrays import find_sorted, find_runs
from gaugeline.llm.parcels import DocumentPartitions, pack_records, build_records

# A hash's occurrence count (1 if only one document contains it) and first document. The document is packed as
# ``row_index << 32 | partition_id``, which takes no more bytes in a large corpus than in a small one.
HASH_COUNT_DTYPE = np.dtype([("key", "u8"), ("count", "i8"), ("first", "i8")])


def count_shared_hashes(
    partitions: DocumentPartitions,
    hash_fn: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Return packed ``HASH_COUNT_DTYPE`` records of shared hashes, keyed by the partitions that contain them.

    ``hash_fn`` returns a partition's hashes and the row index of each.
    """
    n_partitions = partitions.count

    def pre_aggregate(docs: pa.Table) -> pa.Table:
        hashes, row_indices = hash_fn(docs)
        keys, order = _sorted_keys(hashes, n_partitions)
        starts, counts = find_runs(keys)
        doc_refs = row_indices[order] << 32 | docs["bucket"][0].as_py()
        first = np.minimum.reduceat(doc_refs, starts)
        counts[first == np.maximum.reduceat(doc_refs, starts)] = 1
        return pack_records(
            build_records(
                HASH_COUNT_DTYPE, key=keys[starts], count=counts, first=first
            ),
            keys[starts] >> 32,
        )

    def merge_counts(partials: np.ndarray) -> pa.Table:
        partials = partials.take(np.argsort(partials["key"]))
        starts, lengths = find_runs(partials["key"])
        partials["count"] = np.repeat(
            np.add.reduceat(partials["count"], starts), lengths
        )
        shared = partials.compress(partials["count"] > 1)
        source_partitions = shared["first"] & 0xFFFFFFFF
        starts, lengths = find_runs(shared["key"])
        shared["first"] = np.repeat(
            np.minimum.reduceat(shared["first"], starts), lengths
        )
        return pack_records(shared, source_partitions)

    return partitions.relay(
        partitions.send(pre_aggregate), HASH_COUNT_DTYPE, merge_counts
    )


def lookup_hash_counts(
    hashes: np.ndarray, hash_counts: np.ndarray, n_partitions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count of each hash in a partition and, where the count exceeds 1, its first document."""
    hash_counts = hash_counts.take(np.argsort(hash_counts["key"]))
    keys, order = _sorted_keys(hashes, n_partitions)
    positions, is_shared = find_sorted(np.ascontiguousarray(hash_counts["key"]), keys)
    matches = hash_counts.take(positions[is_shared])
    input_indices = order[is_shared]
    counts = np.ones(len(keys), np.int64)
    first = np.zeros(len(keys), np.int64)
    counts[input_indices], first[input_indices] = matches["count"], matches["first"]
    return counts, first


def _sorted_keys(hashes: np.ndarray, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    keys = hashes % np.uint64(n_buckets << 32)
    order = np.argsort(keys)
    return keys[order], order
