"""Detect benchmark contamination in training documents using an Aho-Corasick automaton."""

import itertools
from collections.abc import Sequence
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    xxhash64,
)

from gaugeline.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    lengths_to_parent_indices,
    build_struct_list_array,
)
from gaugeline.llm.corpus import (
    annotate,
    as_bytes,
    ascii_lower,
    count_partitions,
    stage_table,
    text_digest,
    valid,
)
from gaugeline.llm.words import ALPHANUMERIC, SPACE, Words

# Matches a word in ASCII-lowercased text. Equivalent to ``ALPHANUMERIC``.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_ANNOTATION_SCHEMA = (
    "n_words bigint, n_hit bigint, item_ids array<string>, "
    "hits array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = 10,
    automaton_bytes: int = 4 << 20,
) -> DataFrame:
    """Annotate each row with the passages that it shares with the ``fields`` of ``benchmark`` items.

    Typical fields are a question and an answer. Texts are compared as ASCII-lowercased alphanumeric words.
    A window is ``window_words`` consecutive words of a field, or the whole field if it is shorter.

    Adds ``n_words``, ``n_hit`` (words covered by a matching window), ``item_ids`` (as sorted strings) and
    ``hits`` (matched spans, as word indices and code point offsets in the original text). Null text is treated
    as empty in both inputs. Items with a null id are matched but not listed, and duplicate ids are listed once.
    Rows are evaluated independently, regardless of id, and existing columns with the same names are replaced.

    The automaton is broadcast, so each text is scanned once and never shuffled. It takes about 50 times the
    size of the windows in task memory, so multiple passes are used if the windows exceed ``automaton_bytes``.
    """
    windows = _extract_benchmark_windows(benchmark, fields, window_words)
    total_bytes = (
        windows.agg(F.sum(octet_length(concat_ws(" ", "window", "item_id")))).first()[0]
        or 0
    )
    n_shards = count_partitions(total_bytes, automaton_bytes)
    previous_hits = None
    for shard in range(n_shards):
        shard_windows = windows.filter(
            pmod(xxhash64("window", "item_id"), lit(n_shards)) == shard
        )
        automaton = docs.sparkSession.sparkContext.broadcast(
            _build_automaton(shard_windows)
        )
        scanned = annotate(
            docs, partial(_scan, automaton), _ANNOTATION_SCHEMA, previous_hits
        )
        if shard + 1 < n_shards:
            hits = scanned.filter(col("n_hit") > 0).select(
                text_digest(), struct("item_ids", "hits").alias("note")
            )
            previous_hits = stage_table(hits.distinct(), "benchmark-hits")
            automaton.destroy()
    return scanned


def _extract_benchmark_windows(
    benchmark: DataFrame, fields: Sequence[str], window_words: int
) -> DataFrame:
    """Return the distinct (``window``, ``item_id``) pairs, with each window's words joined by spaces."""
    item_id = col("item_id").cast("string")
    texts = benchmark.select(item_id, explode(array(*map(valid, fields))).alias("text"))
    words = texts.select(
        "item_id",
        regexp_extract_all(ascii_lower("text"), lit(_WORD_PATTERN), 0).alias("words"),
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    exploded = words.filter(size("words") > 0).withColumn("first", explode(starts))
    window = array_join(F.slice("words", col("first"), window_words), " ")
    return exploded.select(window.alias("window"), "item_id").distinct()


def _build_automaton(
    windows: DataFrame,
) -> tuple[ahocorasick.Automaton, np.ndarray, list[list[str]]]:
    """Return an automaton that emits window ids, plus the word counts and item ids indexed by window id."""
    rows = windows.groupBy("window").agg(collect_list("item_id")).collect()
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for window_id, (window, _) in enumerate(rows):
        # Pad with spaces to match whole words only. Decoding as Latin-1 maps each byte to one character.
        automaton.add_word(f" {window} ".encode().decode("latin-1"), window_id)
    automaton.make_automaton()
    lengths = np.array([window.count(" ") + 1 for window, _ in rows], np.int64)
    return automaton, lengths, [item_ids for _, item_ids in rows]


def _scan(shared: Broadcast, chunk: pa.RecordBatch) -> dict:
    automaton, lengths, item_ids_by_window = shared.value
    words = Words(as_bytes(chunk["text"]), ALPHANUMERIC)
    ends, window_ids = _find_matches(automaton, words)
    starts, docs = ends - lengths[window_ids], words.offsets.searchsorted(ends) - 1
    within_text = starts >= words.offsets[docs]
    docs, starts, ends, window_ids = (
        column[within_text] for column in (docs, starts, ends, window_ids)
    )

    item_ids = [set() for _ in range(len(chunk))]
    for doc, window_id in set(zip(docs.tolist(), window_ids.tolist())):
        item_ids[doc].update(item_ids_by_window[window_id])
    spans = [
        np.column_stack(
            [docs, starts - words.offsets[docs], ends - words.offsets[docs]]
        )
    ]
    for doc, previous in enumerate(
        chunk["note"].to_pylist() if "note" in chunk.schema.names else ()
    ):
        if previous:
            item_ids[doc].update(previous["item_ids"])
            spans.append(
                [(doc, hit["first_word"], hit["end_word"]) for hit in previous["hits"]]
            )
    return {
        "n_words": words.counts,
        "item_ids": list(map(sorted, item_ids)),
        **_merge_hit_spans(words, *np.concatenate(spans).T),
    }


def _find_matches(
    automaton: ahocorasick.Automaton, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exclusive end word index and the window id of every match in a chunk."""
    keep_mask = words.data != SPACE
    keep_mask[0] = keep_mask[words.ends] = True
    matches = (
        automaton.iter(words.data[keep_mask].tobytes().decode("latin-1"))
        if len(automaton)
        else ()
    )
    match_ends, window_ids = (
        np.fromiter(itertools.chain.from_iterable(matches), np.int64).reshape(-1, 2).T
    )
    return (
        lengths_to_offsets(words.ends - words.starts + 1).searchsorted(match_ends),
        window_ids,
    )


def _merge_hit_spans(
    words: Words, docs: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Merge word spans within each document and map them to code point offsets in the original text."""
    padded_offsets = lengths_to_offsets(words.counts + 1)
    starts, ends = merge_spans(
        padded_offsets[docs] + starts, padded_offsets[docs] + ends
    )
    span_offsets = starts.searchsorted(padded_offsets)
    docs = lengths_to_parent_indices(np.diff(span_offsets))
    starts = starts - padded_offsets[docs]
    ends = ends - padded_offsets[docs]
    byte_offsets = np.stack(
        [
            words.starts[words.offsets[docs] + starts],
            words.ends[words.offsets[docs] + ends - 1],
        ]
    )
    char_starts, char_ends = words.code_points(byte_offsets)
    return {
        "n_hit": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        "hits": build_struct_list_array(
            span_offsets,
            first_word=starts,
            end_word=ends,
            start=char_starts,
            end=char_ends,
        ),
    }
