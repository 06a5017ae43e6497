"""NumPy idioms for runs, ranges and hashes, used inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of SplitMix64.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """A view of bytes whose item ``i`` is the little-endian integer of the eight bytes from ``i``."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where items of these lengths begin when laid end to end, and then where the last ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For items of these lengths laid end to end, the item that each place belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges of these starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before."""
    heads = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=heads[1:])
    return heads


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs of equal values."""
    starts = np.flatnonzero(run_start_mask(values))
    return starts, np.diff(starts, append=len(values))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of keys below 2^32, several times faster than NumPy's."""
    packed = keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & 0xFFFFFFFF).view(np.int64)


def find_sorted(
    ascending: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """By binary search, the place of each wanted value, and whether it is really there."""
    places = ascending.searchsorted(wanted)
    if not len(ascending):
        return places, np.zeros(wanted.shape, bool)
    return places, ascending.take(places, mode="clip") == wanted


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, in order. Spans that touch become one."""
    starts, ends = np.sort(starts), np.sort(ends)
    apart = np.ones(len(starts) + 1, bool)
    apart[1:-1] = starts[1:] > ends[:-1]
    return starts[apart[:-1]], ends[apart[1:]]


def slice_by_size(sizes, size: int) -> Iterator[slice]:
    """Consecutive slices whose items add up to about ``size``. No item is divided."""
    starts, lengths = find_runs(lengths_to_offsets(sizes)[:-1] // size)
    return map(slice, starts.tolist(), (starts + lengths).tolist())


def build_struct_list_array(offsets: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    """An Arrow column of lists of structs, from the fields of all structs and the offsets of the lists."""
    structs = pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)
