"""Remove long substrings that also occur in an earlier document, using blockwise suffix arrays.

A *window* is ``min_bytes`` consecutive bytes of a document, and its *anchor* (minimizer) is the minimum
hash of its substrings of about half that length. Equal windows have equal anchors, so the suffixes of
the corpus can be partitioned into blocks by anchor and each block sorted independently. Adjacent windows
usually share an anchor and are shuffled together as one *segment* of text.

1. Find the anchors shared by multiple documents. Suffixes with any other anchor cannot match.
2. Route the remaining segments to their blocks.
3. Sort the suffixes in each block (:mod:`gaugeline.llm.suffix_sort`). Equal windows become adjacent,
   and occurrences outside the earliest document are emitted as duplicate spans.
4. Remove the duplicate spans from each document.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from gaugeline.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64_view,
    merge_spans,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    slice_by_size,
    concat_ranges,
    run_start_mask,
    find_runs,
    build_struct_list_array,
)
from gaugeline.llm.census import (
    HASH_COUNT_DTYPE,
    lookup_hash_counts,
    count_shared_hashes,
)
from gaugeline.llm.corpus import as_bytes, prepare_documents
from gaugeline.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    DocumentPartitions,
    pack_records,
    build_records,
)
from gaugeline.llm.suffix_sort import SuffixSorter

_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
_SPAN_DTYPE = np.dtype([("doc_id", "i8"), ("start", "i4"), ("length", "i4")])

# Segments overlap, so a block holds about five bytes per suffix.
_BLOCKS_PER_PARTITION = 6
# Batch sizes chosen so that each step's arrays fit in the CPU cache.
_BUCKET_SUFFIXES = 1 << 15
_HASH_BATCH_BYTES = 1 << 16
_WINDOWS_PER_BATCH = 1 << 18


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 50, home_bytes: int = 8 << 20
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in a document with a smaller id.

    The result is exact. Texts are compared as UTF-8, and matches are evaluated on the original input and never
    cross document boundaries. Substrings repeated only within one document are kept. Each task processes
    about ``home_bytes`` of text at a time.

    Returns one row per document with ``doc_id``, ``n_bytes``, ``removed`` (maximal byte spans) and ``kept``
    (the remaining bytes, binary because a span may split a character). Null text is treated as empty, rows with
    a null id are dropped, rows that share an id count as one document, and other columns are ignored.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    partitions = DocumentPartitions(prepare_documents(docs), home_bytes)
    layout = _DedupLayout(min_bytes, partitions.count, crowd=max(2, home_bytes >> 11))
    anchor_counts = count_shared_hashes(partitions, partial(_extract_anchors, layout))
    segments = partitions.receive(
        anchor_counts,
        HASH_COUNT_DTYPE,
        partial(_route_segments, layout),
        PACKED_RECORDS_SCHEMA,
    )
    spans = partitions.relay(
        segments, layout.segment, partial(_find_duplicate_spans, layout)
    )
    return partitions.receive(spans, _SPAN_DTYPE, _remove_spans, _RESULT_SCHEMA)


class _DedupLayout(NamedTuple):
    """Window and partition sizing.

    ``n_homes`` is the number of document partitions. ``crowd`` is the skew threshold: an anchor with a
    higher count is a hot key, with too many segments for one block.
    """

    min_bytes: int
    n_homes: int
    crowd: int

    @property
    def anchor_bytes(self) -> int:
        return max(8, self.min_bytes // 16 * 8)

    @property
    def max_windows(self) -> int:
        """The number of windows that can contain one anchor, which equals the candidate anchors per window."""
        return self.min_bytes - self.anchor_bytes + 1

    @property
    def segment(self) -> np.dtype:
        width = self.max_windows + self.min_bytes - 1
        return np.dtype(
            [
                ("doc_id", "i8"),
                ("start", "i4"),
                ("n_windows", "i4"),
                ("bytes", "u1", width),
            ]
        )

    def block_of(self, hashes: np.ndarray) -> np.ndarray:
        return hashes % np.uint64(self.n_homes * _BLOCKS_PER_PARTITION)


class _SegmentedPartition:
    """One partition's concatenated texts, with the ``starts``, ``n_windows`` and ``anchors`` of their segments."""

    def __init__(self, docs: pa.Table, layout: _DedupLayout):
        texts = as_bytes(docs["text"])
        self._layout = layout
        self._doc_ids = docs["doc_id"].to_numpy()
        self._offsets = lengths_to_offsets(list(map(len, texts)))
        self._data = np.frombuffer(
            b"".join([*texts, bytes(2 * layout.min_bytes)]), np.uint8
        )

        batches = [
            self._anchor_runs(start)
            for start in range(0, self._offsets[-1] or 1, _HASH_BATCH_BYTES)
        ]
        starts, anchors = map(np.concatenate, zip(*batches))
        remaining_windows = (
            self._offsets[self._offsets.searchsorted(starts, "right")]
            - layout.min_bytes
            + 1
            - starts
        )
        lengths = np.minimum(
            np.diff(starts, append=self._offsets[-1]), remaining_windows
        ).clip(0)
        # In periodic text an anchor's run can exceed the segment capacity, so split long runs.
        n_segments = -(-lengths // layout.max_windows)
        run_idx = lengths_to_parent_indices(n_segments)
        offset_in_run = concat_ranges(0, n_segments) * layout.max_windows
        self.starts = starts[run_idx] + offset_in_run
        self.anchors = mix64(anchors[run_idx])
        self.n_windows = np.minimum(
            lengths[run_idx] - offset_in_run, layout.max_windows
        )

    def rows_at(self, starts: np.ndarray) -> np.ndarray:
        return self._offsets.searchsorted(starts, "right") - 1

    def segments(self, starts: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
        """Build records for the given segments, zero-padding their bytes."""
        dtype = self._layout.segment
        doc_idx = self.rows_at(starts)
        rows = sliding_window_view(self._data, dtype["bytes"].itemsize)[starts]
        rows[:, self._layout.min_bytes :] *= (
            np.arange(1, self._layout.max_windows) < n_windows[:, None]
        )
        start = starts - self._offsets[doc_idx]
        return build_records(
            dtype,
            doc_id=self._doc_ids[doc_idx],
            start=start,
            n_windows=n_windows,
            bytes=rows,
        )

    def _anchor_runs(self, start: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and anchor of each run in the batch beginning at ``start``.

        A new run starts wherever the anchor changes or a document begins.
        """
        layout = self._layout
        end = min(start + _HASH_BATCH_BYTES, self._offsets[-1])
        chunks = sliding_uint64_view(self._data[start : end + layout.min_bytes]).copy()
        min_hashes = np.zeros(end - start + layout.max_windows - 1, np.uint64)
        for offset in range(0, layout.anchor_bytes, 8):
            min_hashes += chunks[offset : offset + len(min_hashes)]
            min_hashes ^= min_hashes >> 29
            min_hashes *= GOLDEN_GAMMA
        covered = 1
        while step := min(covered, layout.max_windows - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        is_run_start = run_start_mask(min_hashes)
        is_run_start[
            self._offsets[slice(*self._offsets.searchsorted([start, end]))] - start
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        return start + run_starts, min_hashes[run_starts]


def _extract_anchors(
    layout: _DedupLayout, docs: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    partition = _SegmentedPartition(docs, layout)
    return partition.anchors, partition.rows_at(partition.starts)


def _route_segments(
    layout: _DedupLayout, docs: pa.Table, tallies: np.ndarray
) -> pa.Table:
    """Route shared segments to blocks by anchor. For hot anchors, route each window separately to avoid skew."""
    partition = _SegmentedPartition(docs, layout)
    packed_tables = []
    counts, _ = lookup_hash_counts(partition.anchors, tallies, layout.n_homes)
    is_regular = (counts > 1) & (counts <= layout.crowd)
    is_hot = counts > layout.crowd
    regular_segments = partition.segments(
        partition.starts[is_regular], partition.n_windows[is_regular]
    )
    packed_tables.append(
        pack_records(regular_segments, layout.block_of(partition.anchors[is_regular]))
    )

    def route_local_duplicates(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Route duplicates within this partition to blocks, salting their hash with the partition id.

        Returns indices and hashes for only the earliest document's occurrences of each distinct segment.
        """
        hashes = _hash_segments(segments)
        order = np.argsort(hashes, kind="stable")
        starts, lengths = find_runs(hashes[order])
        duplicate_idx = order[np.repeat(lengths > 1, lengths)]
        salted_hashes = mix64(
            hashes[duplicate_idx] + np.uint64(docs["bucket"][0].as_py())
        )
        packed_tables.append(
            pack_records(segments.take(duplicate_idx), layout.block_of(salted_hashes))
        )
        doc_ids = segments["doc_id"][order]
        earliest_idx = np.sort(order[doc_ids == np.repeat(doc_ids[starts], lengths)])
        return earliest_idx, hashes[earliest_idx]

    starts = partition.starts[is_hot]
    n_windows = partition.n_windows[is_hot]
    distinct_idx, _ = route_local_duplicates(partition.segments(starts, n_windows))
    for batch in slice_by_size(n_windows[distinct_idx], _WINDOWS_PER_BATCH):
        window_starts = concat_ranges(
            starts[distinct_idx[batch]], n_windows[distinct_idx[batch]]
        )
        windows = partition.segments(window_starts, np.ones_like(window_starts))
        earliest_idx, hashes = route_local_duplicates(windows)
        packed_tables.append(
            pack_records(windows.take(earliest_idx), layout.block_of(hashes))
        )
    return pa.concat_tables(packed_tables)


def _hash_segments(segments: np.ndarray) -> np.ndarray:
    rows = segments["bytes"]
    hashes = segments["n_windows"].astype(np.uint64)
    for column in np.pad(rows, [(0, 0), (0, -rows.shape[1] % 8)]).view(np.uint64).T:
        hashes = mix64(hashes * GOLDEN_GAMMA + column)
    return hashes


def _find_duplicate_spans(layout: _DedupLayout, segments: np.ndarray) -> pa.Table:
    """Return the spans of the windows in one block that also occur in an earlier document."""
    # Identical segments have the same suffixes, so sort only one copy, tagged with their minimum doc_id.
    segments = segments.take(np.argsort(_hash_segments(segments)))
    is_run_start = run_start_mask(segments["n_windows"])
    is_run_start[1:] |= (segments["bytes"][1:] != segments["bytes"][:-1]).any(axis=1)
    distinct = segments.compress(is_run_start)
    distinct["doc_id"] = np.minimum.reduceat(
        segments["doc_id"], np.flatnonzero(is_run_start)
    )
    is_duplicate = (
        segments["doc_id"][:, None]
        > _find_earliest_doc_ids(layout, distinct)[np.cumsum(is_run_start) - 1]
    )

    edges = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
    segment_idx, first_window = np.divmod(edges[0::2], layout.max_windows + 1)
    start = segments["start"][segment_idx] + first_window
    length = edges[1::2] - edges[0::2] + layout.min_bytes - 1
    spans = build_records(
        _SPAN_DTYPE, doc_id=segments["doc_id"][segment_idx], start=start, length=length
    )
    return pack_records(spans, spans["doc_id"] % layout.n_homes)


def _find_earliest_doc_ids(layout: _DedupLayout, segments: np.ndarray) -> np.ndarray:
    """Return, for each window of each segment, the minimum doc_id among equal windows in the suffix array."""
    # Append a unique separator to each segment so that suffix comparisons do not run into the next one.
    separators = np.arange(len(segments), dtype=np.uint32).view(np.uint8).reshape(-1, 4)
    rows = np.hstack([segments["bytes"], separators])
    lengths = segments["n_windows"] + layout.min_bytes - 1
    byte_mask = np.arange(rows.shape[1], dtype=np.int32) < lengths[:, None]
    byte_mask[:, -4:] = True
    sorter = SuffixSorter(rows[byte_mask])
    windows = concat_ranges(lengths_to_offsets(lengths + 4)[:-1], segments["n_windows"])

    doc_ids = np.repeat(segments["doc_id"], lengths + 4)
    for suffixes in sorter.sorted_buckets(windows, _BUCKET_SUFFIXES):
        starts = np.flatnonzero(
            np.r_[True, ~sorter.agree(suffixes[:-1], suffixes[1:], layout.min_bytes)]
        )
        sizes = np.diff(starts, append=len(suffixes))
        doc_ids[suffixes] = np.repeat(
            np.minimum.reduceat(doc_ids[suffixes], starts), sizes
        )
    earliest_ids = np.full((len(segments), layout.max_windows), np.iinfo(np.int64).max)
    earliest_ids[np.arange(layout.max_windows) < segments["n_windows"][:, None]] = (
        doc_ids[windows]
    )
    return earliest_ids


def _remove_spans(docs: pa.Table, spans: np.ndarray) -> pa.Table:
    texts = as_bytes(docs["text"])
    doc_ids = docs["doc_id"].to_numpy()
    sizes = np.array(list(map(len, texts)))
    # Leave a one-byte gap between documents so that their spans cannot merge.
    offsets = lengths_to_offsets(sizes + 1)
    starts = offsets[doc_ids.searchsorted(spans["doc_id"])] + spans["start"]
    starts, ends = merge_spans(starts, starts + spans["length"])
    bounds = starts.searchsorted(offsets)
    doc_starts = np.repeat(offsets[:-1], np.diff(bounds))
    starts, ends = starts - doc_starts, ends - doc_starts
    for doc_idx in np.flatnonzero(np.diff(bounds)):
        doc_spans = slice(bounds[doc_idx], bounds[doc_idx + 1])
        texts[doc_idx] = b"".join(
            texts[doc_idx][a:b]
            for a, b in zip([0, *ends[doc_spans]], [*starts[doc_spans], None])
        )
    removed = build_struct_list_array(bounds, start=starts, end=ends)
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_bytes": sizes,
            "removed": removed,
            "kept": pa.array(texts, pa.binary()),
        }
    )
