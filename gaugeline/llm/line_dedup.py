"""Deduplicate lines or paragraphs across a corpus by content hash."""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, struct

from gaugeline.llm.arrays import lengths_to_parent_indices, concat_ranges
from gaugeline.llm.corpus import arrow_schema, iter_chunks, prepare_documents

LINE_END = re.compile(r"\n")
PARAGRAPH_END = re.compile(r"\n(?:[^\S\n]*+\n)++")
_SENTENCE_END = re.compile(r"[.!?] ++")

_OCCURRENCES_SCHEMA = "digest binary, rank double, doc_id bigint, unit_no bigint"
_RESULT_SCHEMA = "doc_id bigint, n_units bigint, removed array<struct<start: bigint, end: bigint>>, text string"


def remove_repeated_units(
    docs: DataFrame,
    unit_end: re.Pattern = LINE_END,
    min_chars: int = 20,
    min_sentence_chars: int | None = None,
    rank: Column | None = None,
) -> DataFrame:
    """Keep the first occurrence of each unit (line or paragraph) and remove duplicates with their line endings.

    Units are compared after NFKC normalization, case folding and whitespace collapsing; blank units are kept.
    Occurrences are ordered by the numeric ``rank`` (nulls last), then ``doc_id``, then offset, so duplicates
    within a document are also removed. Web text often has a whole paragraph on one line, which hides passages
    copied into it; set ``min_sentence_chars`` to treat sentences as units too.

    Units of any length are compared, and only incidental duplicates such as a lone ``Yes.`` are kept. A duplicate
    is incidental if it occurs once in its document, that document also has original text, and its run of adjacent
    duplicates has fewer than ``min_chars`` characters in whole lines or paragraphs and fewer than
    ``min_sentence_chars`` in total.

    Returns one row per document with ``doc_id``, ``n_units`` (the number of non-blank units), ``removed`` (code
    point spans in the original text) and the remaining ``text``. Null text is treated as empty, rows with a null
    id are dropped, rows with the same id are treated as one document, and other columns are ignored.

    Only the first occurrence of each digest is joined back to its document, whose other units are then known to be
    duplicates. This avoids skew: even a line in a third of all documents is aggregated before the shuffle and never
    used as a join key.
    """
    corpus = prepare_documents(
        docs, (lit(0) if rank is None else rank).cast("double").alias("rank")
    )
    occurrences_schema = arrow_schema(_OCCURRENCES_SCHEMA)
    result_schema = arrow_schema(_RESULT_SCHEMA)
    split_units = partial(_split_units, unit_end, min_sentence_chars is not None)
    remove_duplicates = partial(_remove_duplicate_runs, min_chars, min_sentence_chars)

    def hash_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            units = [list(split_units(text)) for text in chunk["text"].to_pylist()]
            digests = [
                xxhash.xxh3_128_digest(unit.normal_form.encode())
                for doc_units in units
                for unit in doc_units
            ]
            counts = np.array(list(map(len, units)))
            doc_keys = chunk.select(["rank", "doc_id"]).take(
                lengths_to_parent_indices(counts)
            )
            yield pa.record_batch(
                [digests, *doc_keys.columns, concat_ranges(0, counts)],
                schema=occurrences_schema,
            )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            rows = [
                remove_duplicates(doc, list(split_units(doc["text"])))
                for doc in chunk.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, result_schema)

    sort_key = struct(col("rank").isNull(), "rank", "doc_id", "unit_no")
    earliest = (
        corpus.mapInArrow(hash_units, _OCCURRENCES_SCHEMA)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("winner"))
    )
    earliest_by_doc = earliest.groupBy("winner.doc_id").agg(
        collect_list("winner.unit_no").alias("won")
    )
    return (
        corpus.drop("rank")
        .join(earliest_by_doc, "doc_id", "left")
        .mapInArrow(deduplicate_batches, _RESULT_SCHEMA)
    )


class _Unit(NamedTuple):
    start: int
    end: int
    normal_form: str
    is_sentence: bool


def _split_units(
    unit_end: re.Pattern, with_sentences: bool, text: str
) -> Iterator[_Unit]:
    """Yield each non-blank unit, followed by its sentences if ``with_sentences`` is set and it has more than one."""

    def iter_units(bounds: list[int], is_sentence: bool) -> Iterator[_Unit]:
        for start, end in pairwise(bounds):
            if normal_form := " ".join(
                unicodedata.normalize("NFKC", text[start:end]).casefold().split()
            ):
                yield _Unit(start, end, normal_form, is_sentence)

    for unit in iter_units(
        [0, *(match.end() for match in unit_end.finditer(text)), len(text)],
        is_sentence=False,
    ):
        yield unit
        if with_sentences:
            content_end = unit.start + len(text[unit.start : unit.end].rstrip())
            if sentence_ends := [
                match.end()
                for match in _SENTENCE_END.finditer(text, unit.start, content_end)
            ]:
                yield from iter_units(
                    [unit.start, *sentence_ends, content_end], is_sentence=True
                )


def _find_duplicate_runs(
    units: list[_Unit], originals: set[int]
) -> Iterator[list[_Unit]]:
    """Return runs of consecutive duplicate units, given the indices of first occurrences in ``originals``.

    A duplicate line or paragraph is included as a whole, without its individual sentences.
    """
    segments, cursor = [], 0
    for unit_no, unit in enumerate(units):
        has_sentences = unit_no + 1 < len(units) and units[unit_no + 1].start < unit.end
        if unit.start >= cursor and not (has_sentences and unit_no in originals):
            segments.append(None if unit_no in originals else unit)
            cursor = unit.end
    return (list(run) for is_duplicate, run in groupby(segments, bool) if is_duplicate)


def _remove_duplicate_runs(
    min_chars: int, min_sentence_chars: int | None, doc: dict, units: list[_Unit]
) -> dict:
    def meets_min_length(run: list[_Unit]) -> bool:
        if (
            min_sentence_chars is not None
            and len(" ".join(unit.normal_form for unit in run)) >= min_sentence_chars
        ):
            return True
        return len(
            " ".join(unit.normal_form for unit in run if not unit.is_sentence)
        ) >= max(min_chars, 1)

    text = doc["text"]
    originals = set(doc["won"] or ())
    removable = {
        unit
        for run in _find_duplicate_runs(units, originals)
        if not originals or meets_min_length(run)
        for unit in run
    }
    counts = Counter(unit.normal_form for unit in units)
    removed, kept_parts, cursor = [], [], 0
    for unit_no, unit in enumerate(units):
        if (
            unit_no not in originals
            and unit.start >= cursor
            and (unit in removable or counts[unit.normal_form] > 1)
        ):
            removed.append({"start": unit.start, "end": unit.end})
            kept_parts.append(text[cursor : unit.start])
            cursor = unit.end
    return {
        "doc_id": doc["doc_id"],
        "n_units": len(units),
        "removed": removed,
        "text": "".join(kept_parts) + text[cursor:],
    }
