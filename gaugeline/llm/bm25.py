"""A BM25 inverted index over one shard of documents, in which the documents are also the queries."""

from collections.abc import Sequence

import numpy as np

from gaugeline.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    slice_by_size,
    concat_ranges,
    find_runs,
    stable_argsort,
)
from gaugeline.llm.corpus import CHUNK_BYTES
from gaugeline.llm.words import ALPHANUMERIC, Words

# Standard BM25 parameters for term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75


class Bm25Index:
    """Inverted index of alphanumeric terms. Terms unique to one document cannot match another and are dropped."""

    def __init__(self, texts: Sequence[bytes]):
        self._n_docs = len(texts)
        doc_bits = len(texts).bit_length()
        keys, doc_lengths = [], []
        for chunk in slice_by_size(list(map(len, texts)), CHUNK_BYTES):
            words = Words(texts[chunk], ALPHANUMERIC)
            # Term hash in the high bits, document index in the low bits, so one sort builds the posting lists.
            keys.append(
                words.hashes() << doc_bits
                | (lengths_to_parent_indices(words.counts) + chunk.start).view(
                    np.uint64
                )
            )
            doc_lengths.append(words.counts)
        keys = np.concatenate(keys)
        doc_lengths = np.concatenate(doc_lengths)
        keys.sort()
        starts, term_freqs = find_runs(keys)
        keys = keys[starts]
        _, doc_freqs = find_runs(keys >> doc_bits)
        is_shared = np.repeat(doc_freqs > 1, doc_freqs)
        self._sizes = doc_freqs[doc_freqs > 1]
        term_freqs = term_freqs[is_shared].astype(np.float32)
        self._starts = lengths_to_offsets(self._sizes)[:-1]
        self._docs = (keys[is_shared] & ((1 << doc_bits) - 1)).view(np.int64)

        idf = np.log1p((self._n_docs - self._sizes + 0.5) / (self._sizes + 0.5)).astype(
            np.float32
        )
        length_norm = (
            _K1 * (1 - _B + _B * doc_lengths / (doc_lengths.mean() or 1))
        ).astype(np.float32)
        self._weights = (
            np.repeat(idf, self._sizes)
            * (_K1 + 1)
            * term_freqs
            / (term_freqs + length_norm[self._docs])
        )
        # Positive floats sort like their bit patterns, so a document's entries sort by descending weight, then term.
        entries = (~self._weights.view(np.uint32)).astype(
            np.uint64
        ) << 32 | lengths_to_parent_indices(self._sizes).view(np.uint64)
        self._by_doc = entries[stable_argsort(self._docs)]
        self._doc_offsets = lengths_to_offsets(
            np.bincount(self._docs, minlength=self._n_docs)
        )

    def scores(self, doc_index: int, query_terms: int) -> np.ndarray:
        """Score every document against the ``query_terms`` highest-weighted terms of document ``doc_index``."""
        doc_entries = self._by_doc[
            self._doc_offsets[doc_index] : self._doc_offsets[doc_index + 1]
        ]
        terms = np.sort(doc_entries)[:query_terms].view(np.int64) & 0xFFFFFFFF
        postings = concat_ranges(self._starts[terms], self._sizes[terms])
        return np.bincount(self._docs[postings], self._weights[postings], self._n_docs)
