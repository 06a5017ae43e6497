"""Extract the main text of web pages by removing the lines that each shares with its nearest page.

Pages that are close in a host's URL order share a template, so the longest common subsequence of their
lines recovers that template. Diffing alone fails in two cases, which semantic markup handles where it is
available: adverts and comments change from page to page, and two articles may quote the same paragraph.
"""

import os
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    last,
    lead,
    length,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from gaugeline.llm.corpus import (
    arrow_schema,
    iter_chunks,
    deduplicate_by_id,
    stage_table,
    valid,
)
from gaugeline.llm.html_lines import Line, extract_text_lines
from gaugeline.llm.urls import url_host, url_path
from gaugeline.operators.skew import join_many_to_one

# Line roles derived from the markup: always removed (boilerplate), removed if shared with the nearest page, always kept.
_FURNITURE, _UNDECIDED, _PROSE = range(3)
_OUTLINE_DTYPE = np.dtype([("digest", "u8"), ("n_chars", "u4"), ("role", "u1")])

_OUTLINES_SCHEMA = "page_id bigint, host string, path string, outline binary"
_ALIGNMENT_SCHEMA = "page_id bigint, paired_with bigint, nearness bigint, shared array<boolean>, is_first boolean"
_LINES_SCHEMA = "page_id bigint, url string, lines array<struct<number: int, is_prose: boolean, text: string>>"


def extract_main_text(pages: DataFrame, duplicate_threshold: float = 0.9) -> DataFrame:
    """Extract each page's article text, one block per line, from ``page_id``, ``url`` and ``html``.

    A page is aligned with the previous and next pages of its host in path order, and paired with the one with the
    longer common path prefix. Adjacent pages are duplicates if they share at least ``duplicate_threshold`` of their
    non-boilerplate text, and each page in a run of duplicates is aligned with the pages before and after the whole
    run. Shared lines are removed, except for the paragraphs of a declared article: an ``<article>``, ``<main>`` or
    the element containing the title. Lines marked up as boilerplate or outside a declared article are also removed.

    Returns ``page_id``, ``url``, ``text``, ``paired_with`` and ``n_shared_lines``. A page that has no host or is the
    only one on its host gets a null ``paired_with`` and is filtered by markup alone. Null HTML yields empty text,
    rows with a null id are dropped, rows are deduplicated by id, and other columns are ignored.
    """
    pages = deduplicate_by_id(
        pages.select(col("page_id").cast("long"), "url", valid("html").alias("text")),
        "page_id",
    )
    outlines_schema, alignment_schema, lines_schema = map(
        arrow_schema, (_OUTLINES_SCHEMA, _ALIGNMENT_SCHEMA, _LINES_SCHEMA)
    )

    def build_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            rows = [
                {**page, "outline": _build_outline(page["text"])}
                for page in chunk.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, outlines_schema)

    def align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                row
                for pair in batch.to_pylist()
                for row in _align_pages(pair["page"], pair["next"], duplicate_threshold)
            ]
            yield pa.RecordBatch.from_pylist(rows, alignment_schema)

    def extract_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            rows = [
                {**page, "lines": _candidate_lines(page["text"])}
                for page in chunk.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, lines_schema)

    pages_with_host = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path"), "text"
    )
    page_ranges = _assign_url_ranges(
        pages_with_host.filter(col("host") != "").mapInArrow(
            build_outlines, _OUTLINES_SCHEMA
        )
    )
    adjacent_alignments = stage_table(
        _pair_adjacent_pages(page_ranges).mapInArrow(align_pairs, _ALIGNMENT_SCHEMA),
        "page-alignments",
    )
    nonadjacent_alignments = (
        _pair_skipping_duplicates(page_ranges, adjacent_alignments)
        .mapInArrow(align_pairs, _ALIGNMENT_SCHEMA)
        .filter("is_first")
    )
    nearest = adjacent_alignments.union(nonadjacent_alignments).groupBy("page_id")
    nearest = nearest.agg(
        F.max(struct("nearness", "paired_with", "shared")).alias("pair")
    )
    # Parsing twice is cheaper than storing the text; it is shuffled once, without its markup.
    joined = pages.mapInArrow(extract_lines, _LINES_SCHEMA).join(
        nearest, "page_id", "left"
    )
    shared_mask = col("pair.shared")
    retained_lines = F.filter(
        "lines",
        lambda line: line.is_prose
        | ~coalesce(get(shared_mask, line.number), lit(False)),
    )
    return joined.select(
        "page_id",
        "url",
        array_join(retained_lines["text"], "\n").alias("text"),
        "pair.paired_with",
        zeroifnull(
            array_size(F.filter(shared_mask, lambda is_shared: is_shared))
        ).alias("n_shared_lines"),
    )


def longest_common_subsequence(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask per array that selects a longest common subsequence, using linear memory (Hirschberg)."""
    left_mask = np.zeros(len(left), bool)
    right_mask = np.zeros(len(right), bool)
    common_items = set(left.tolist()) & set(right.tolist())
    stack = [
        tuple(
            np.flatnonzero([item in common_items for item in side.tolist()])
            for side in (left, right)
        )
    ]
    while stack:
        rows, columns = stack.pop()
        size = min(len(rows), len(columns))
        prefix_len = np.append(
            left[rows[:size]] == right[columns[:size]], False
        ).argmin()
        left_mask[rows[:prefix_len]] = right_mask[columns[:prefix_len]] = True
        rows = rows[prefix_len:]
        columns = columns[prefix_len:]
        if len(rows) == 1 and len(matches := columns[right[columns] == left[rows[0]]]):
            left_mask[rows[0]] = right_mask[matches[0]] = True
        elif len(rows) > 1 and len(columns):
            upper = rows[: len(rows) // 2]
            lower = rows[len(rows) // 2 :]
            forward = _lcs_lengths(left[upper], right[columns])
            split = (
                forward + _lcs_lengths(left[lower[::-1]], right[columns[::-1]])[::-1]
            ).argmax()
            stack += [(upper, columns[:split]), (lower, columns[split:])]
    return left_mask, right_mask


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence of ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for item in left:
        np.maximum.accumulate(
            np.where(right == item, lengths[:-1] + 1, lengths[1:]), out=lengths[1:]
        )
    return lengths


def _assign_url_ranges(outlines: DataFrame) -> DataFrame:
    """Range-partition non-empty pages by URL, returning each ``page`` with its ``host`` and partition id as ``range``."""
    outlines = stage_table(outlines.filter(length("outline") > 0), "page-outlines")
    partitioned = outlines.repartitionByRange("host", "path", "page_id")
    page = struct("path", "page_id", "outline").alias("page")
    return stage_table(
        partitioned.select("host", spark_partition_id().alias("range"), page),
        "page-ranges",
    )


def _pair_adjacent_pages(page_ranges: DataFrame) -> DataFrame:
    """Pair each ``page`` with the ``next`` one on its host. Only boundary pages are paired across ranges."""
    within_range = page_ranges.select(
        "page", lead("page").over(Window.partitionBy("host", "range").orderBy("page"))
    )
    boundaries = page_ranges.groupBy("host", "range").agg(
        F.min("page").alias("first"), F.max("page").alias("last")
    )
    across_ranges = boundaries.select(
        "last", lead("first").over(Window.partitionBy("host").orderBy("range"))
    )
    return (
        within_range.union(across_ranges)
        .toDF("page", "next")
        .filter(col("next").isNotNull())
    )


def _pair_skipping_duplicates(
    page_ranges: DataFrame, adjacent_alignments: DataFrame
) -> DataFrame:
    """Pair each ``page`` whose neighbour is a duplicate with the ``next`` page past the duplicates on that side."""
    neighbours = adjacent_alignments.groupBy("page_id").agg(
        F.max(when(~col("is_first"), col("paired_with"))).alias("before"),
        F.max(when(col("is_first"), col("paired_with"))).alias("after"),
    )
    positions = page_ranges.select("host", "range", "page.path", "page.page_id").join(
        neighbours, "page_id", "left"
    )
    positions = stage_table(positions, "page-places")
    partner_dfs = []
    # The page at the end of a run has a partner. Forward-fill it within each range, then across ranges.
    for side, order, last_agg in (("before", asc, F.max), ("after", desc, F.min)):
        range_window = Window.partitionBy("host", "range").orderBy(
            order("path"), order("page_id")
        )
        host_window = (
            Window.partitionBy("host")
            .orderBy(order("range"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        last_partner = last_agg(
            when(col(side).isNotNull(), struct("path", "page_id", side))
        )[side]
        boundaries = positions.groupBy("host", "range").agg(last_partner.alias("last"))
        carryover = boundaries.select(
            "host",
            "range",
            last("last", ignorenulls=True).over(host_window).alias("handed"),
        )
        partner = coalesce(last(side, ignorenulls=True).over(range_window), "handed")
        filled = positions.join(carryover, ["host", "range"]).withColumn(
            "partner", partner
        )
        partner_dfs.append(
            filled.filter(col(side).isNull()).select("page_id", "partner").dropna()
        )
    partner_ids = (
        DataFrame.union(*partner_dfs)
        .groupBy("page_id")
        .agg(collect_list("partner").alias("partners"))
    )
    partner_ids = stage_table(partner_ids, "page-partners")
    duplicates = join_many_to_one(
        page_ranges.select("page.page_id", "page"), partner_ids, ["page_id"]
    )
    partner_pages = page_ranges.select(
        col("page.page_id").alias("partner"), col("page").alias("next")
    )
    duplicates = duplicates.select("page", explode("partners").alias("partner"))
    return join_many_to_one(duplicates, partner_pages, ["partner"]).select(
        "page", "next"
    )


def _align_pages(page: dict, next_page: dict, duplicate_threshold: float) -> list[dict]:
    """Return one row per page with a mask of its shared lines, or no rows if the two pages are duplicates."""
    outlines = [
        np.frombuffer(side["outline"], _OUTLINE_DTYPE) for side in (page, next_page)
    ]
    shared_masks = longest_common_subsequence(
        *(outline["digest"] for outline in outlines)
    )
    char_counts = [
        outline["n_chars"] * (outline["role"] != _FURNITURE) for outline in outlines
    ]
    if all(
        counts[mask].sum() >= duplicate_threshold * counts.sum()
        for counts, mask in zip(char_counts, shared_masks)
    ):
        return []
    ids = page["page_id"], next_page["page_id"]
    prefix_len = len(os.path.commonprefix([page["path"], next_page["path"]]))
    return [
        {
            "page_id": page_id,
            "paired_with": other_id,
            "nearness": prefix_len,
            "shared": mask.tolist(),
            "is_first": page_id == ids[0],
        }
        for page_id, other_id, mask in zip(ids, reversed(ids), shared_masks)
    ]


def _build_outline(html: str) -> bytes:
    lines = extract_text_lines(html)
    rows = [
        (xxhash.xxh3_64_intdigest(line.text.encode()), len(line.text), role)
        for line, role in _classify_lines(lines)
    ]
    return np.array(rows, _OUTLINE_DTYPE).tobytes()


def _candidate_lines(html: str) -> list[tuple[int, bool, str]]:
    numbered = enumerate(_classify_lines(extract_text_lines(html)))
    return [
        (number, role == _PROSE, line.text)
        for number, (line, role) in numbered
        if role != _FURNITURE
    ]


def _classify_lines(lines: list[Line]) -> Iterator[tuple[Line, int]]:
    article_mask = _declared_article_mask(lines)
    has_title = any(
        in_article and _is_title(line) for line, in_article in zip(lines, article_mask)
    )
    has_article = any(article_mask)
    for line, in_article in zip(lines, article_mask):
        context = line.place
        if context.in_furniture or (
            context.article and context.article.aside and not in_article
        ):
            yield line, _FURNITURE
        elif context.in_header:
            yield line, (
                _PROSE
                if in_article and context.prose_element in ("h1", "h2")
                else _FURNITURE
            )
        elif in_article:
            yield line, (
                _PROSE if context.prose_element and not line.is_link else _UNDECIDED
            )
        elif _is_title(line) and not has_title:
            yield line, _UNDECIDED
        else:
            yield line, _FURNITURE if has_article or line.is_link else _UNDECIDED


def _is_title(line: Line) -> bool:
    return line.place.prose_element == "h1" and not line.place.in_furniture


def _declared_article_mask(lines: list[Line]) -> list[bool]:
    """Return a mask of the lines inside the article declared by the markup; all false if there is none."""
    contexts = [line.place for line in lines]
    if any(
        titled_article_mask := [
            bool(context.article and context.article.titled) for context in contexts
        ]
    ):
        return titled_article_mask
    content_mask = [
        not (context.in_furniture or (context.article and context.article.aside))
        for context in contexts
    ]
    char_counts = [
        len(line.text) * (is_content and not line.is_link)
        for line, is_content in zip(lines, content_mask)
    ]
    title_indices = [
        i
        for i, line in enumerate(lines)
        if content_mask[i] and _is_title(line) and not line.place.in_header
    ]
    article_mask = [
        is_content and context.article is not None
        for context, is_content in zip(contexts, content_mask)
    ]
    container_mask = (
        [
            is_content and in_container
            for is_content, in_container in zip(
                content_mask, _title_container_mask(lines, title_indices[0])
            )
        ]
        if title_indices
        else []
    )
    for mask in (article_mask, container_mask):
        if any(mask) and 2 * sum(compress(char_counts, mask)) >= sum(char_counts):
            return mask
    return [
        is_content and context.in_main
        for context, is_content in zip(contexts, content_mask)
    ]


def _title_container_mask(lines: list[Line], title_index: int) -> list[bool]:
    """Return a mask of the lines in the element that starts with the title, ignoring one that wraps the whole page."""
    depth = lines[title_index].depth - 1
    end = next(
        (
            i
            for i in range(title_index + 1, len(lines))
            if lines[i].shared_depth < depth
        ),
        len(lines),
    )
    has_container = lines[title_index].shared_depth < depth and end - title_index < len(
        lines
    )
    return [has_container and title_index <= i < end for i in range(len(lines))]
