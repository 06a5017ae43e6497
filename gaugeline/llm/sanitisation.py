"""Redact personal data, and the terms from which a reader of the corpus could infer it.

Based on Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization". A protected
entity has information content ``-log p(entity)``, of which a term discloses ``log p(entity | term) / p(entity)``,
their pointwise mutual information. The term's *disclosure* is that fraction, from 0 to 1. Probabilities
are relative document frequencies.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gaugeline.llm.arrays import lengths_to_offsets
from gaugeline.llm.corpus import (
    CHUNK_BYTES,
    annotate,
    arrow_schema,
    as_bytes,
    iter_chunks,
    stage_table,
    text_digest,
    valid,
)
from gaugeline.llm.identifiers import (
    Span,
    normalize_identifier,
    find_identifiers,
    may_have_identifiers,
)
from gaugeline.llm.words import ALPHANUMERIC, Words, distinct_per_text
from gaugeline.operators.skew import join_many_to_one
from gaugeline.sources.tables import create_local_dataframe

PROTECTED, TERM = "protected", "term"
REDACTION_MARKER = "[REDACTED]"

_ANNOTATION_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint>>, sanitised string"
)
_MENTIONS_SCHEMA = "entities array<struct<entity: bigint, near: array<bigint>>>, terms array<bigint>, surroundings array<bigint>"


@dataclass(frozen=True)
class SanitisationPolicy:
    """Configuration of what to protect in addition to the identifiers, and how strictly.

    ``protected`` lists words or phrases such as names or diseases, matched case-insensitively. A term co-occurs with
    an entity if both are in the same document, and is redacted if its disclosure reaches ``max_disclosure``. A window
    of ``reach`` words on either side of each distinguishes a new context from a duplicate. ``broader`` maps a word to
    a more general term, which may have a broader one in turn.
    """

    protected: Sequence[str] = ()
    broader: Mapping[str, str] = field(default_factory=dict)
    max_disclosure: float = 0.9
    reach: int = 20

    def entities(self, text: bytes) -> list[Span]:
        spans = find_identifiers(text.decode()) if may_have_identifiers(text) else []
        if phrases := "|".join(
            map(re.escape, sorted(filter(None, self.protected), key=len, reverse=True))
        ):
            matches = re.finditer(
                rf"(?<!\w)(?:{phrases})(?!\w)", text.decode(), re.IGNORECASE
            )
            spans += [Span(PROTECTED, *match.span()) for match in matches]
        return spans


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Annotate each row with the ``spans`` to redact and the ``sanitised`` text.

    Span offsets are in code points. Identifiers come first, ordered by kind and start, then protected phrases, then
    every occurrence outside those spans of a term from :func:`find_revealing_terms`, even in documents that mention
    no entity. An identifier is generalised to its kind, such as ``[EMAIL]``. A term is generalised to its nearest
    safe broader term, or redacted if there is none. Overlapping spans are replaced together.

    Null text is treated as empty. Every row is counted and processed as a document, regardless of its id. Existing
    columns with the output names are overwritten.
    """
    texts = docs.select(valid().alias("text"))
    revealing_terms = find_revealing_terms(texts, policy)
    replacements = _build_replacements(revealing_terms, policy)
    terms = annotate(texts, _distinct_terms, "terms array<bigint>").select(
        text_digest(), "terms"
    )
    matched_terms = join_many_to_one(
        terms.select("digest", explode("terms").alias("term")), replacements, ["term"]
    )
    doc_replacements = matched_terms.groupBy("digest").agg(
        collect_set(struct("term", "replacement")).alias("note")
    )
    return annotate(
        docs,
        partial(_sanitise_chunk, policy),
        _ANNOTATION_SCHEMA,
        stage_table(doc_replacements, "terms-to-replace"),
    )


def find_revealing_terms(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return the hash of each ``term`` whose ``disclosure`` of any entity reaches the policy's threshold.

    A rare word co-occurs perfectly with anything it appears next to once, including in duplicates of that passage.
    A term therefore counts only if it occurs with the entity in at least two distinct contexts. A context consists
    of the words near the entity plus, if the term is not among them, the words around the term.
    """
    texts = docs.select(valid().alias("text"))
    mentions = texts.mapInArrow(
        partial(_extract_mentions, policy, arrow_schema(_MENTIONS_SCHEMA)),
        _MENTIONS_SCHEMA,
    )
    mentions = stage_table(
        mentions.withColumn("doc_no", monotonically_increasing_id()), "mentions"
    )
    doc_entities = mentions.select("doc_no", inline("entities"))
    # An entity found in only one document has a single context, so it need not be joined to that document's terms.
    entity_counts = (
        doc_entities.groupBy("entity")
        .agg(count("*").alias("n_entity"))
        .filter(col("n_entity") > 1)
    )
    doc_entities = join_many_to_one(
        doc_entities, stage_table(entity_counts, "entities"), ["entity"]
    ).withColumn("beside", xxhash64("near"))
    cooccurrences = doc_entities.join(mentions.drop("entities"), "doc_no").select(
        *doc_entities.columns,
        inline(arrays_zip("terms", "surroundings")).alias("term", "around"),
    )
    distant_term_context = when(~array_contains("near", col("term")), col("around"))
    cooccurrences = cooccurrences.withColumn(
        "context",
        when(col("around").isNotNull(), xxhash64("beside", distant_term_context)),
    )
    pairs = cooccurrences.groupBy("entity", "n_entity", "term")
    pairs = pairs.agg(
        count("*").alias("n_both"),
        (F.min("context") != F.max("context")).alias("varied"),
    )
    pairs = stage_table(pairs.filter("varied").drop("varied"), "co-occurrences")

    partial_counts = texts.mapInArrow(_count_terms, "term bigint, n bigint")
    term_counts = stage_table(
        partial_counts.groupBy("term").agg(F.sum("n").alias("n_term")), "term-counts"
    )

    information_content = log(texts.count() / col("n_entity"))
    # An entity that appears in every document has zero information content, so no term can disclose it.
    disclosure = 1 + try_divide(log(col("n_both") / col("n_term")), information_content)
    pair_stats = join_many_to_one(pairs, term_counts, ["term"])
    max_disclosures = pair_stats.groupBy("term").agg(
        F.max(disclosure).alias("disclosure")
    )
    return stage_table(
        max_disclosures.filter(col("disclosure") >= policy.max_disclosure),
        "revealing-terms",
    )


def _build_replacements(
    revealing_terms: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Map each revealing ``term`` to its ``replacement``: the nearest safe broader term, or the redaction marker."""
    if not policy.broader:
        return revealing_terms.select(
            "term", lit(REDACTION_MARKER).alias("replacement")
        )
    hierarchy_rows = []
    for word, broader in policy.broader.items():
        for height in range(
            len(policy.broader) if len(word_hashes := _hash_terms(word)) == 1 else 0
        ):
            if not policy.entities(broader.encode()):
                hierarchy_rows += [
                    (word_hashes[0], height, broader, part)
                    for part in _hash_terms(broader)
                ]
            if (broader := policy.broader.get(broader)) is None:
                break
    hierarchy = create_local_dataframe(
        revealing_terms.sparkSession,
        hierarchy_rows,
        "term bigint, height int, broader string, part bigint",
    )
    safe_candidates = (
        hierarchy.join(
            revealing_terms.withColumnRenamed("term", "part"), "part", "left"
        )
        .groupBy("term", "height", "broader")
        .agg(count("disclosure").alias("n_revealing"))
        .filter(col("n_revealing") == 0)
    )
    nearest = safe_candidates.groupBy("term").agg(
        F.min(struct("height", "broader"))["broader"].alias("broader")
    )
    replacement = coalesce("broader", lit(REDACTION_MARKER)).alias("replacement")
    return stage_table(
        revealing_terms.join(nearest, "term", "left").select("term", replacement),
        "replacements",
    )


def _hash_terms(text: str) -> list[int]:
    return Words([text.encode()], ALPHANUMERIC).hashes().view(np.int64).tolist()


def _distinct_terms(chunk: pa.RecordBatch) -> dict:
    words = Words(as_bytes(chunk["text"]), ALPHANUMERIC)
    terms, counts = distinct_per_text(words.hashes(), words.counts)
    return {
        "terms": pa.ListArray.from_arrays(
            lengths_to_offsets(counts), terms.view(np.int64)
        )
    }


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, 8 * CHUNK_BYTES):
        term_arrays = [
            _distinct_terms(chunk)["terms"].values.to_numpy()
            for chunk in iter_chunks([batch])
        ]
        terms, counts = np.unique(np.concatenate(term_arrays), return_counts=True)
        yield pa.record_batch({"term": terms, "n": counts})


def _words_outside_spans(
    text: bytes, spans: list[Span]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes, start offsets and end offsets of the words that do not overlap any span."""
    words = Words([text], ALPHANUMERIC)
    starts, ends = words.code_points(np.stack([words.starts, words.ends]))
    is_outside = np.ones(len(starts), bool)
    for span in spans:
        is_outside[
            ends.searchsorted(span.start, "right") : starts.searchsorted(span.end)
        ] = False
    return (
        words.hashes().view(np.int64)[is_outside],
        starts[is_outside],
        ends[is_outside],
    )


def _extract_mentions(
    policy: SanitisationPolicy, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each document with entities, emit them with their nearby terms, and all terms with their context hashes."""
    for chunk in iter_chunks(batches):
        rows = [
            _build_mention_record(text, spans, policy)
            for text in as_bytes(chunk["text"])
            if (spans := policy.entities(text))
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


def _build_mention_record(
    text: bytes, spans: list[Span], policy: SanitisationPolicy
) -> dict:
    """Build the mention record for one document.

    ``surroundings`` holds each term's context hash: the sum of the word hashes in its context windows, or null if
    the term occurs only inside entities.
    """
    word_hashes, starts, _ = _words_outside_spans(text, spans)
    decoded = text.decode()
    entity_windows = defaultdict(list)
    for span in spans:
        position = starts.searchsorted(span.start)
        entity_windows[normalize_identifier(decoded, span)].append(
            word_hashes[max(position - policy.reach, 0) : position + policy.reach]
        )
    entities = [
        {
            "entity": xxhash.xxh3_64_intdigest(entity.encode()) >> 1,
            "near": np.unique(np.concatenate(windows)),
        }
        for entity, windows in entity_windows.items()
    ]
    prefix_sums = lengths_to_offsets(word_hashes)
    positions = np.arange(len(word_hashes))
    window_sums = prefix_sums.take(
        positions + policy.reach + 1, mode="clip"
    ) - prefix_sums.take(positions - policy.reach, mode="clip")
    terms = np.unique(Words([text], ALPHANUMERIC).hashes().view(np.int64))
    context_hashes = np.zeros(len(terms), np.int64)
    np.add.at(context_hashes, terms.searchsorted(word_hashes), window_sums)
    return {
        "entities": entities,
        "terms": terms,
        "surroundings": np.where(np.isin(terms, word_hashes), context_hashes, None),
    }


def _sanitise_chunk(policy: SanitisationPolicy, chunk: pa.RecordBatch) -> dict:
    all_spans, sanitised = [], []
    for text, term_replacements in zip(
        as_bytes(chunk["text"]), chunk["note"].to_pylist()
    ):
        spans = policy.entities(text)
        replacements = [
            REDACTION_MARKER if span.kind == PROTECTED else f"[{span.kind.upper()}]"
            for span in spans
        ]
        if term_replacements:
            replacement_by_term = {
                entry["term"]: entry["replacement"] for entry in term_replacements
            }
            terms, starts, ends = _words_outside_spans(text, spans)
            for i in np.flatnonzero(np.isin(terms, list(replacement_by_term))):
                spans.append(Span(TERM, int(starts[i]), int(ends[i])))
                replacements.append(replacement_by_term[terms[i]])
        all_spans.append(spans)
        sanitised.append(
            _replace(text.decode(), spans, replacements) if spans else text
        )
    return {"spans": all_spans, "sanitised": sanitised}


def _replace(text: str, spans: list[Span], replacements: list[str]) -> str:
    parts, cursor = [], 0
    for span, replacement in sorted(
        zip(spans, replacements), key=lambda pair: pair[0].start
    ):
        if span.start >= cursor:
            parts += [text[cursor : span.start], replacement]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
