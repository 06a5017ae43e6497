"""Pack many small records into a few rows to reduce shuffle overhead.

A posting or a suffix is about a dozen bytes, less than Spark's per-row overhead. Each task therefore packs
all its records for one ``bucket`` into one binary payload (the ``parcel`` column), and Spark groups those rows.
More buckets mean smaller payloads. Small payloads are left uncompressed and processed in bulk, so at worst a
record costs as much as a row.
"""

import itertools
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod

from gaugeline.llm.arrays import lengths_to_offsets, find_runs, stable_argsort
from gaugeline.llm.corpus import as_bytes, count_partitions, size_in_bytes

PACKED_RECORDS_SCHEMA = "bucket bigint, is_compressed boolean, parcel binary"

_MIN_COMPRESSED_BYTES = 1024
# With the default group sizes, a task reads about 256 MB of text, which limits recomputation after an executor is lost.
_GROUPS_PER_TASK = 32


def build_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field."""
    records = np.empty(len(fields[dtype.names[0]]), dtype)
    for name in dtype.names:
        records[name] = fields[name]
    return records


def pack_records(records: np.ndarray, buckets: np.ndarray) -> pa.Table:
    """Pack records into one payload per bucket. Large payloads are byte-transposed so that they compress better."""
    order = stable_argsort(buckets)
    starts, lengths = find_runs(buckets[order])
    byte_matrix = records.view(np.uint8).reshape(len(records), records.itemsize)
    is_large = lengths * records.itemsize >= _MIN_COMPRESSED_BYTES
    compress = zstandard.ZstdCompressor(level=1).compress
    indices_per_bucket = (
        order[start : start + length]
        for start, length in zip(starts[is_large], lengths[is_large])
    )
    compressed = pa.array(
        [
            compress(byte_matrix.take(indices, axis=0).T.tobytes())
            for indices in indices_per_bucket
        ],
        pa.binary(),
    )

    offsets = lengths_to_offsets(lengths[~is_large] * records.itemsize).astype(np.int32)
    data = byte_matrix.take(order[np.repeat(~is_large, lengths)], axis=0).tobytes()
    uncompressed = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    large_first = np.argsort(~is_large, kind="stable")
    bucket_ids = buckets[order[starts[large_first]]].astype(np.int64)
    payloads = pa.concat_arrays([compressed, uncompressed])
    return pa.table(
        {
            "bucket": bucket_ids,
            "is_compressed": is_large[large_first],
            "parcel": payloads,
        }
    )


def unpack_records(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack all payloads into a single structured array."""
    payloads = packed["parcel"]
    decompress = zstandard.ZstdDecompressor().decompress
    uncompressed = b"".join(
        as_bytes(payloads.filter(pc.invert(packed["is_compressed"])))
    )
    parts = [np.frombuffer(uncompressed, np.uint8).reshape(-1, dtype.itemsize)]
    for payload in as_bytes(payloads.filter(packed["is_compressed"])):
        parts.append(
            np.frombuffer(decompress(payload), np.uint8).reshape(dtype.itemsize, -1).T
        )
    byte_matrix = np.concatenate(
        parts, out=np.empty((sum(map(len, parts)), dtype.itemsize), np.uint8)
    )
    return byte_matrix.reshape(-1).view(dtype)


def repartition_and_group(df: DataFrame, *keys: str, n_groups: int = 0) -> GroupedData:
    """Repartition explicitly and group by ``keys``, so Spark does not coalesce small but compute-heavy partitions.

    Given ``n_groups``, the task count scales with the corpus and may exceed the session's shuffle partitions.
    """
    min_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(min_partitions, count_partitions(n_groups, _GROUPS_PER_TASK)), *keys
    ).groupBy(*keys)


class DocumentPartitions:
    """Documents partitioned by ``doc_id % count`` into ``count`` buckets of about ``home_bytes`` each.

    Spark shuffles the texts only once, no matter how often a query plan reads the buckets.
    """

    def __init__(self, docs: DataFrame, home_bytes: int):
        min_buckets = max(
            count_partitions(size_in_bytes(docs), home_bytes),
            2 * docs.sparkSession.sparkContext.defaultParallelism,
        )
        # A prime bucket count avoids skew when ids are strided.
        self.count = next(
            n
            for n in itertools.count(min_buckets)
            if all(n % d for d in range(2, math.isqrt(n) + 1))
        )
        bucketed = docs.withColumn("bucket", pmod("doc_id", lit(self.count)))
        self._homes = repartition_and_group(bucketed, "bucket", n_groups=self.count)

    def send(self, func: Callable[[pa.Table], pa.Table]) -> DataFrame:
        """Apply ``func`` to each bucket's documents, sorted by id, and return the packed records it produces."""
        return self._homes.applyInArrow(
            lambda docs: func(docs.sort_by("doc_id")), PACKED_RECORDS_SCHEMA
        )

    def relay(
        self,
        packed_df: DataFrame,
        dtype: np.dtype,
        func: Callable[[np.ndarray], pa.Table],
    ) -> DataFrame:
        """Apply ``func`` to each bucket's unpacked records; it returns the packed records for the next step."""
        buckets = repartition_and_group(packed_df, "bucket", n_groups=self.count)
        return buckets.applyInArrow(
            lambda packed: func(unpack_records(packed, dtype)), PACKED_RECORDS_SCHEMA
        )

    def receive(
        self,
        packed_df: DataFrame,
        dtype: np.dtype,
        func: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup by bucket and apply ``func`` to each bucket's documents, sorted by id, and its unpacked records."""
        cogrouped = self._homes.cogroup(packed_df.groupBy("bucket"))
        return cogrouped.applyInArrow(
            lambda docs, packed: func(
                docs.sort_by("doc_id"), unpack_records(packed, dtype)
            ),
            schema,
        )
