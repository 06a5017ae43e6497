"""Quality filter that rejects text whose compression ratio is too low or too high for prose."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    log2,
    octet_length,
    percentile,
    sqrt,
)

from gaugeline.llm.arrays import GOLDEN_GAMMA, lengths_to_parent_indices, concat_ranges
from gaugeline.llm.corpus import annotate, as_bytes, valid
from gaugeline.llm.words import CASE_SENSITIVE_NON_SPACE, Words


class CompressionBand(NamedTuple):
    """Expected range of the compression ratio (compressed / original size) for prose of length ``n_bytes``."""

    n_bytes: int
    low: float
    high: float


# Compression table overhead dominates short texts, so the bounds decrease with length. Alphabetic prose falls
# near the middle of each band; base64-encoded random data stays above 0.75 at any length.
PROSE_BANDS = (
    CompressionBand(32, 0.60, 1.40),
    CompressionBand(256, 0.40, 0.95),
    CompressionBand(1024, 0.32, 0.77),
    CompressionBand(4096, 0.26, 0.72),
    CompressionBand(16384, 0.21, 0.70),
    CompressionBand(65536, 0.17, 0.70),
)

_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes.
_SPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_REPEAT_NGRAM_SIZE = 3
# Number of length classes per doubling of text length when fitting bands, giving at most 62 classes.
_CLASSES_PER_OCTAVE = 2

_ANNOTATION_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, ratio double, odd_chunk_share double, reason string, kept boolean"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. ``bands`` must be sorted by ascending length and are interpolated on a log scale."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: Sequence[CompressionBand] = PROSE_BANDS
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3
    zstd_level: int = 3

    def limits(self, n_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum allowed compression ratio for each text length."""
        lengths, lows, highs = np.transpose(self.bands)
        log_size = np.log(np.maximum(n_bytes, 1))
        return np.interp(log_size, np.log(lengths), lows), np.interp(
            log_size, np.log(lengths), highs, left=np.inf
        )

    def compressor(self) -> Callable[[bytes], bytes]:
        return zstandard.ZstdCompressor(
            level=self.zstd_level, write_content_size=False
        ).compress


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Annotate each row with a ``kept`` flag, a rejection ``reason`` and the underlying metrics.

    The reason is the first failed check among ``too_short`` and ``repeated_words`` (either sets ``base_failed``),
    ``repetitive`` and ``incompressible`` (the zstandard ``ratio`` of the whole text is outside the band for
    its length), and ``odd_chunks`` (too many fixed-size chunks are outside their band, which catches junk that
    the overall ratio would average out). The last chunk overlaps the previous one so that all are the same size.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate
    an earlier one) and ``n_repeat_words`` (words in a repeated trigram). Null text is treated as empty and
    rejected as too short. Rows are evaluated independently, regardless of id, and existing columns with the
    same names are replaced. No shuffle is required.
    """
    return annotate(docs, partial(_evaluate_quality, rules), _ANNOTATION_SCHEMA)


def fit_bands(
    docs: DataFrame,
    trusted: DataFrame,
    rules: QualityRules = QualityRules(),
    outlier_fraction: float = 0.001,
    margin: float = 0.02,
) -> QualityRules:
    """Return ``rules`` with the lower bounds raised to fit the documents whose ``doc_id`` is in ``trusted``.

    The default bands must accept any prose, so they also pass text padded with separators or full of symbols.
    Ratios vary much less within a single corpus. For each length class, the bound is the ``outlier_fraction``
    quantile of the trusted ratios, minus a relative ``margin`` that grows as the sample shrinks. Classes with
    no samples keep their bound. Upper bounds are determined by random data and are left unchanged.

    Null ids and empty texts are ignored, and duplicates in ``trusted`` count once. All samples are used, but
    only their id, class and ratio are shuffled, and each class is reduced to a histogram with bin width 0.001.
    """
    texts = docs.select("doc_id", valid().alias("text")).filter(col("text") != "")
    ratios = annotate(
        texts,
        lambda chunk: {"ratio": _compression_ratios(as_bytes(chunk["text"]), rules)},
        "ratio double",
    )
    length_class = F.round(log2(octet_length("text")) * _CLASSES_PER_OCTAVE).cast("int")
    class_bounds = (
        ratios.select(
            "doc_id",
            length_class.alias("length_class"),
            floor(col("ratio") * 1000).alias("ratio"),
        )
        .join(trusted.select("doc_id"), "doc_id", "semi")
        .groupBy("length_class")
        .agg(
            percentile("ratio", outlier_fraction)
            / 1000
            * (1 - margin - 0.5 / sqrt(count("*")))
        )
    )
    if not (fitted := dict(class_bounds.collect())):
        return rules
    # Pad with one class on each side so that interpolation returns to the original bounds.
    class_ids = range(max(min(fitted) - 1, 0), max(fitted) + 2)
    midpoints = [2 ** (n / _CLASSES_PER_OCTAVE) for n in class_ids]
    fitted_lows = [fitted.get(n, 0) for n in class_ids]
    band_lengths = [band.n_bytes for band in rules.bands]
    lengths = np.union1d(
        band_lengths, [round(mid) for mid in midpoints if mid > band_lengths[0]]
    ).astype(int)
    lows, highs = rules.limits(lengths)
    lows = np.maximum(lows, np.interp(np.log(lengths), np.log(midpoints), fitted_lows))
    return replace(
        rules,
        bands=tuple(
            map(CompressionBand, lengths.tolist(), lows.tolist(), highs.tolist())
        ),
    )


def _evaluate_quality(rules: QualityRules, chunk: pa.RecordBatch) -> dict:
    texts = as_bytes(chunk["text"])
    words = Words(texts, CASE_SENSITIVE_NON_SPACE)
    n_repeat_words = _count_repeated_words(words)
    ratio = _compression_ratios(texts, rules)
    outlier_chunk_fraction = _outlier_chunk_fractions(texts, rules)
    low, high = rules.limits(np.array(list(map(len, texts))))
    failures = {
        "too_short": words.counts < rules.min_words,
        "repeated_words": 100 * n_repeat_words
        > rules.max_repeat_percent * words.counts,
        "repetitive": ratio < low,
        "incompressible": ratio > high,
        "odd_chunks": outlier_chunk_fraction > rules.max_odd_chunk_share,
    }
    reason = np.select(list(failures.values()), list(failures), "")
    return {
        "n_words": words.counts,
        "word_chars": [
            len(text.translate(None, _SPACE_AND_CONTINUATION_BYTES)) for text in texts
        ],
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in texts
        ],
        "n_dup_lines": list(map(_count_repeated_lines, texts)),
        "n_repeat_words": n_repeat_words,
        "base_failed": failures["too_short"] | failures["repeated_words"],
        "ratio": ratio,
        "odd_chunk_share": outlier_chunk_fraction,
        "reason": pa.array(reason, mask=reason == ""),
        "kept": reason == "",
    }


def _compression_ratios(texts: list[bytes], rules: QualityRules) -> np.ndarray:
    compress = rules.compressor()
    return np.array(
        [len(compress(text)) / len(text) if text else 1.0 for text in texts]
    )


def _outlier_chunk_fractions(texts: list[bytes], rules: QualityRules) -> np.ndarray:
    """Return the fraction of each text's chunks whose compression ratio is outside the band."""
    compress = rules.compressor()
    size = rules.chunk_bytes
    low, high = (float(limit) * size for limit in rules.limits(np.array(size)))

    def compute_outlier_fraction(text: bytes) -> float:
        if len(text) <= size:
            return 0.0
        starts = [*range(0, len(text) - size, size), len(text) - size]
        return sum(
            not low <= len(compress(text[start : start + size])) <= high
            for start in starts
        ) / len(starts)

    return np.array(list(map(compute_outlier_fraction, texts)))


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    hashes, counts = words.shingles(_REPEAT_NGRAM_SIZE)
    hashes += lengths_to_parent_indices(counts).view(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(hashes)
    duplicates = np.flatnonzero(np.diff(hashes[order]) == 0)
    ngram_starts = concat_ranges(words.offsets[:-1], counts)[
        order[np.concatenate([duplicates, duplicates + 1])]
    ]
    is_repeated = np.zeros(words.offsets[-1], bool)
    is_repeated[np.add.outer(ngram_starts, range(_REPEAT_NGRAM_SIZE))] = True
    return np.diff(np.flatnonzero(is_repeated).searchsorted(words.offsets))
