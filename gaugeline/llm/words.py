"""Vectorized word tokenization for batches of texts, using NumPy arrays.

Words and shingles are identified by 64-bit hashes.
"""

import itertools
from collections.abc import Sequence

import numpy as np

from gaugeline.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64_view,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

SPACE = 0x20

# Translation tables that map every non-word byte to a space. The last two also lowercase ASCII letters.
CASE_SENSITIVE_NON_SPACE = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in range(256)
)
NON_SPACE = CASE_SENSITIVE_NON_SPACE.lower()
ALPHANUMERIC = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else SPACE for byte in range(256)
).lower()

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """A batch of texts tokenized into words.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words, starting at word ``offsets[t]``.
    """

    def __init__(self, texts: Sequence[bytes], alphabet: bytes = NON_SPACE):
        self.data = np.frombuffer(
            b" ".join([b"", *texts, b" " * 8]).translate(alphabet), np.uint8
        )
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        is_word_byte = self.data != SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.offsets = self.starts.searchsorted(self.text_starts)
        self.counts = np.diff(self.offsets)

    def hashes(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Hash the full bytes of each word in ``selection`` (all words by default)."""
        uint64_view = sliding_uint64_view(self.data)
        starts = self.starts[selection]
        lengths = self.ends[selection] - starts
        hashes = mix64(
            (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(lengths > 8)
        n_chunks = (lengths[long_words] - 1) >> 3
        word_idx = np.repeat(long_words, n_chunks)
        offsets = concat_ranges(1, n_chunks) << 3
        chunks = (
            uint64_view[starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(mix64(chunks) + offsets.view(np.uint64)),
            lengths_to_offsets(n_chunks)[:-1],
        )
        return hashes

    def spaced_hashes(self, gap: int) -> tuple[np.ndarray, np.ndarray]:
        """Return word hashes padded with ``gap`` zeros before, between and after texts, and each text's offset."""
        offsets = lengths_to_offsets(self.counts + gap) + gap
        padded_hashes = np.zeros(offsets[-1], np.uint64)
        padded_hashes[concat_ranges(offsets[:-1], self.counts)] = self.hashes()
        return padded_hashes, offsets[:-1]

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``size``-word shingles and the shingle count per text.

        A non-empty text with fewer than ``size`` words produces one shingle.
        """
        padded_hashes, offsets = self.spaced_hashes(size)
        windows = padded_hashes[:-size].copy()
        for shift in range(1, size):
            windows *= GOLDEN_GAMMA
            windows += padded_hashes[shift : shift - size]
        counts = np.maximum(self.counts - size + 1, self.counts > 0)
        return mix64(windows[concat_ranges(offsets, counts)]), counts

    def code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets relative to the start of each text."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.text_starts - continuations.searchsorted(self.text_starts)
        text_idx = self.text_starts.searchsorted(byte_offsets, "right") - 1
        return (
            byte_offsets
            - continuations.searchsorted(byte_offsets)
            - text_starts[text_idx]
        )


def distinct_per_text(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashes in ascending order, and the distinct count per text."""
    sorted_hashes = hashes.copy()
    offsets = lengths_to_offsets(counts)
    for start, end in itertools.pairwise(offsets.tolist()):
        sorted_hashes[start:end].sort()
    is_run_start = run_start_mask(sorted_hashes)
    is_run_start[offsets[:-1][counts > 0]] = True
    distinct_idx = np.flatnonzero(is_run_start)
    return sorted_hashes[distinct_idx], np.diff(distinct_idx.searchsorted(offsets))
